-- Actives per OS, one OS per account and window (ios over android over blank).
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
tim AS (SELECT * FROM (VALUES ('a1'), ('a7'), ('ac30')) t(timing)),
win AS (
  SELECT d.report_date, t.timing,
         CASE t.timing WHEN 'a1' THEN d.report_date WHEN 'a7' THEN d.report_date - 6
              ELSE CAST(date_trunc('month', d.report_date) AS DATE) END AS ws
  FROM days d, tim t),
a AS (SELECT game_code, id, CAST(log_date AS DATE) AS day,
             CASE WHEN lower(os) = 'android' THEN 1 WHEN lower(os) IN ('ios', 'iphone', 'iphone os') THEN 2 ELSE 0 END AS rk
      FROM activity_log WHERE id IS NOT NULL),
best AS (SELECT a.game_code, w.report_date, w.timing, a.id, MAX(a.rk) AS rk
         FROM win w JOIN a ON a.day BETWEEN w.ws AND w.report_date GROUP BY ALL)
SELECT game_code, report_date, timing, CASE rk WHEN 2 THEN 'ios' WHEN 1 THEN 'android' ELSE '' END AS os,
       COUNT(*) AS active
FROM best GROUP BY ALL
