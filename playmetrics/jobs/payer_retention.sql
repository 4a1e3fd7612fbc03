-- Cohort-day first payers who pay again on the report day; empty cohorts give no row.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
lags AS (SELECT * FROM (VALUES (1), (3), (7), (14), (30)) t(n)),
fp AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS first_paid FROM (
    SELECT game_code, id, log_date FROM payment_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'charge') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
pd AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS day FROM payment_log WHERE id IS NOT NULL),
c AS (
  SELECT f.game_code, d.report_date, 'a' || l.n AS timing, COUNT(*) AS cohort,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM pd WHERE pd.game_code = f.game_code AND pd.id = f.id
                                        AND pd.day = d.report_date)) AS retained
  FROM fp f JOIN lags l ON TRUE JOIN days d ON f.first_paid = d.report_date - l.n
  GROUP BY ALL)
SELECT game_code, report_date, timing, cohort, retained, 100.0 * retained / cohort AS rate FROM c
