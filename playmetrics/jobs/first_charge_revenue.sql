-- Accounts whose first payment ever is in each window, with all their window payments.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
tim AS (SELECT * FROM (VALUES ('a1'), ('a7'), ('a30'), ('ac7'), ('ac30')) t(timing)),
games AS (SELECT DISTINCT game_code FROM payment_log),
fp AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS first_paid FROM (
    SELECT game_code, id, log_date FROM payment_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'charge') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
win AS (
  SELECT g.game_code, d.report_date, t.timing,
         CASE t.timing WHEN 'a1' THEN d.report_date WHEN 'a7' THEN d.report_date - 6 WHEN 'a30' THEN d.report_date - 29
              WHEN 'ac7' THEN CAST(date_trunc('week', d.report_date) AS DATE)
              ELSE CAST(date_trunc('month', d.report_date) AS DATE) END AS ws
  FROM games g, days d, tim t),
payers AS (
  SELECT w.game_code, w.report_date, w.timing, COUNT(f.id) AS payers
  FROM win w LEFT JOIN fp f ON f.game_code = w.game_code AND f.first_paid BETWEEN w.ws AND w.report_date
  GROUP BY ALL),
rev AS (
  SELECT w.game_code, w.report_date, w.timing, SUM(p.net_amt) AS net, SUM(p.gross_amt) AS gross
  FROM win w JOIN fp f ON f.game_code = w.game_code AND f.first_paid BETWEEN w.ws AND w.report_date
  JOIN payment_log p ON p.game_code = f.game_code AND p.id = f.id
   AND CAST(p.log_date AS DATE) BETWEEN w.ws AND w.report_date
  GROUP BY ALL)
SELECT a.game_code, a.report_date, a.timing, a.payers, COALESCE(r.net, 0) AS net,
       COALESCE(r.gross, 0) AS gross
FROM payers a LEFT JOIN rev r USING (game_code, report_date, timing)
