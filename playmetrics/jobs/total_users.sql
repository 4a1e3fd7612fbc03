-- Accounts ever seen by the end of each day.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
games AS (SELECT game_code FROM activity_log UNION SELECT game_code FROM account_history),
fs AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS f FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id)
SELECT g.game_code, d.report_date, COUNT(fs.id) AS total
FROM games g CROSS JOIN days d LEFT JOIN fs ON fs.game_code = g.game_code AND fs.f <= d.report_date
GROUP BY ALL
