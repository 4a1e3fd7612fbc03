-- Registrations per channel of the registration-day rows, in each window.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
tim AS (SELECT * FROM (VALUES ('a1'), ('a7'), ('ac30')) t(timing)),
win AS (
  SELECT d.report_date, t.timing,
         CASE t.timing WHEN 'a1' THEN d.report_date WHEN 'a7' THEN d.report_date - 6
              ELSE CAST(date_trunc('month', d.report_date) AS DATE) END AS ws
  FROM days d, tim t),
reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
pairs AS (
  SELECT r.game_code, r.id, r.reg_date,
         CASE WHEN a.game_code IS NULL THEN 'other' WHEN trim(COALESCE(a.channel, '')) = '' THEN 'other' ELSE a.channel END AS channel
  FROM reg r LEFT JOIN activity_log a ON a.game_code = r.game_code AND a.id = r.id AND CAST(a.log_date AS DATE) = r.reg_date)
SELECT p.game_code, w.report_date, w.timing, p.channel, COUNT(DISTINCT p.id) AS registered
FROM win w JOIN pairs p ON p.reg_date BETWEEN w.ws AND w.report_date
GROUP BY ALL
