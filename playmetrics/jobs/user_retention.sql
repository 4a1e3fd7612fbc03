-- Cohort-day actives found active again on the report day.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
lags AS (SELECT * FROM (VALUES (1), (3), (7), (14), (30)) t(n)),
games AS (SELECT DISTINCT game_code FROM activity_log),
ud AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS day FROM activity_log WHERE id IS NOT NULL),
c AS (
  SELECT g.game_code, d.report_date, 'a' || l.n AS timing,
         (SELECT COUNT(*) FROM ud x WHERE x.game_code = g.game_code AND x.day = d.report_date - l.n) AS cohort,
         (SELECT COUNT(*) FROM ud x JOIN ud y ON x.game_code = y.game_code AND x.id = y.id
          WHERE x.game_code = g.game_code AND x.day = d.report_date - l.n AND y.day = d.report_date) AS retained
  FROM games g, days d, lags l)
SELECT game_code, report_date, timing, cohort, retained,
       CASE WHEN cohort = 0 THEN 0.0 ELSE 100.0 * retained / cohort END AS rate
FROM c
