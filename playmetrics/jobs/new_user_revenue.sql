-- Payments in each window from accounts registered in the same window.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
tim AS (SELECT * FROM (VALUES ('a1'), ('a7'), ('a30'), ('ac7'), ('ac30')) t(timing)),
games AS (SELECT DISTINCT game_code FROM payment_log),
reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
pay AS (SELECT p.*, CAST(p.log_date AS DATE) AS day, r.reg_date FROM payment_log p JOIN reg r USING (game_code, id)),
win AS (
  SELECT g.game_code, d.report_date, t.timing,
         CASE t.timing WHEN 'a1' THEN d.report_date WHEN 'a7' THEN d.report_date - 6 WHEN 'a30' THEN d.report_date - 29
              WHEN 'ac7' THEN CAST(date_trunc('week', d.report_date) AS DATE)
              ELSE CAST(date_trunc('month', d.report_date) AS DATE) END AS ws
  FROM games g, days d, tim t)
SELECT w.game_code, w.report_date, w.timing, COUNT(DISTINCT p.id) AS payers,
       COALESCE(SUM(p.net_amt), 0) AS net,
       COALESCE(SUM(p.gross_amt), 0) AS gross
FROM win w LEFT JOIN pay p
  ON p.game_code = w.game_code AND p.day BETWEEN w.ws AND w.report_date AND p.reg_date BETWEEN w.ws AND w.report_date
GROUP BY w.game_code, w.report_date, w.timing
