-- Payments per channel in each window from accounts registered in the same window.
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
p AS (SELECT x.game_code, x.id, x.net_amt, x.gross_amt, CAST(x.log_date AS DATE) AS day, r.reg_date,
             CASE WHEN trim(COALESCE(x.channel, '')) = '' THEN 'other' ELSE x.channel END AS channel
      FROM payment_log x JOIN reg r ON r.game_code = x.game_code AND r.id = x.id)
SELECT p.game_code, w.report_date, w.timing, p.channel, COUNT(DISTINCT p.id) AS payers,
       SUM(p.net_amt) AS net, SUM(p.gross_amt) AS gross
FROM win w JOIN p ON p.day BETWEEN w.ws AND w.report_date AND p.reg_date BETWEEN w.ws AND w.report_date
GROUP BY ALL
