-- Payers, net and gross per payment channel in each window.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
tim AS (SELECT * FROM (VALUES ('a1'), ('a7'), ('a30'), ('ac7'), ('ac30')) t(timing)),
win AS (
  SELECT d.report_date, t.timing,
         CASE t.timing WHEN 'a1' THEN d.report_date WHEN 'a7' THEN d.report_date - 6 WHEN 'a30' THEN d.report_date - 29
              WHEN 'ac7' THEN CAST(date_trunc('week', d.report_date) AS DATE)
              ELSE CAST(date_trunc('month', d.report_date) AS DATE) END AS ws
  FROM days d, tim t),
p AS (SELECT *, CAST(log_date AS DATE) AS day,
             CASE WHEN trim(COALESCE(pay_channel, '')) = '' THEN 'other' ELSE pay_channel END AS pc
      FROM payment_log)
SELECT p.game_code, w.report_date, w.timing, p.pc AS pay_channel, COUNT(DISTINCT p.id) AS payers,
       SUM(p.net_amt) AS net, SUM(p.gross_amt) AS gross
FROM win w JOIN p ON p.day BETWEEN w.ws AND w.report_date
GROUP BY ALL
