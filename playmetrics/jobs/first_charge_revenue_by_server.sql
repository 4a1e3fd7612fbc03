-- Window payments per merged server of accounts whose first payment is in the window.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
tim AS (SELECT * FROM (VALUES ('a1'), ('a7'), ('ac30')) t(timing)),
win AS (
  SELECT d.report_date, t.timing,
         CASE t.timing WHEN 'a1' THEN d.report_date WHEN 'a7' THEN d.report_date - 6
              ELSE CAST(date_trunc('month', d.report_date) AS DATE) END AS ws
  FROM days d, tim t),
fp AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS first_paid FROM (
    SELECT game_code, id, log_date FROM payment_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'charge') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
m AS (SELECT DISTINCT game_code, id, merge_id FROM server_merges),
p AS (SELECT x.game_code, x.id, x.net_amt, x.gross_amt, CAST(x.log_date AS DATE) AS day, f.first_paid,
             CASE WHEN COALESCE(trim(COALESCE(m.merge_id, x.sid)), '') = '' THEN 'other' ELSE COALESCE(m.merge_id, x.sid) END AS sid
      FROM payment_log x JOIN fp f ON f.game_code = x.game_code AND f.id = x.id
      LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid)
SELECT p.game_code, w.report_date, w.timing, p.sid, COUNT(DISTINCT p.id) AS payers,
       SUM(p.net_amt) AS net, SUM(p.gross_amt) AS gross
FROM win w JOIN p ON p.day BETWEEN w.ws AND w.report_date AND p.first_paid BETWEEN w.ws AND w.report_date
GROUP BY ALL
