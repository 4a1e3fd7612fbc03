-- Cohort-day registrations active on the report day.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
lags AS (SELECT * FROM (VALUES (1), (3), (7), (14), (30)) t(n)),
games AS (SELECT DISTINCT game_code FROM activity_log),
reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
ud AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS day FROM activity_log WHERE id IS NOT NULL),
c AS (
  SELECT g.game_code, d.report_date, 'a' || l.n AS timing,
         (SELECT COUNT(*) FROM reg r WHERE r.game_code = g.game_code AND r.reg_date = d.report_date - l.n) AS cohort,
         (SELECT COUNT(*) FROM reg r JOIN ud y ON r.game_code = y.game_code AND r.id = y.id
          WHERE r.game_code = g.game_code AND r.reg_date = d.report_date - l.n AND y.day = d.report_date) AS retained
  FROM games g, days d, lags l)
SELECT game_code, report_date, timing, cohort, retained,
       CASE WHEN cohort = 0 THEN 0.0 ELSE 100.0 * retained / cohort END AS rate
FROM c
