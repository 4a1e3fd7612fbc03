-- Distinct actives per merged server in each window.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
tim AS (SELECT * FROM (VALUES ('a1'), ('a7'), ('ac30')) t(timing)),
win AS (
  SELECT d.report_date, t.timing,
         CASE t.timing WHEN 'a1' THEN d.report_date WHEN 'a7' THEN d.report_date - 6
              ELSE CAST(date_trunc('month', d.report_date) AS DATE) END AS ws
  FROM days d, tim t),
m AS (SELECT DISTINCT game_code, id, merge_id FROM server_merges),
a AS (SELECT x.game_code, x.id, CAST(x.log_date AS DATE) AS day, CASE WHEN COALESCE(trim(COALESCE(m.merge_id, x.sid)), '') = '' THEN 'other' ELSE COALESCE(m.merge_id, x.sid) END AS sid
      FROM activity_log x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid WHERE x.id IS NOT NULL)
SELECT a.game_code, w.report_date, w.timing, a.sid, COUNT(DISTINCT a.id) AS active
FROM win w JOIN a ON a.day BETWEEN w.ws AND w.report_date
GROUP BY ALL
