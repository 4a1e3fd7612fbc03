-- Cohort-day (account, merged server) pairs active again on the same server on the report day.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
lags AS (SELECT * FROM (VALUES (1), (3), (7), (14), (30)) t(n)),
m AS (SELECT DISTINCT game_code, id, merge_id FROM server_merges),
a AS (SELECT DISTINCT x.game_code, x.id, CAST(x.log_date AS DATE) AS day, CASE WHEN COALESCE(trim(COALESCE(m.merge_id, x.sid)), '') = '' THEN 'other' ELSE COALESCE(m.merge_id, x.sid) END AS sid
      FROM activity_log x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid WHERE x.id IS NOT NULL),
c AS (
  SELECT a.game_code, d.report_date, 'a' || l.n AS timing, a.sid, COUNT(*) AS cohort,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.game_code = a.game_code AND b.id = a.id
                                        AND b.sid = a.sid AND b.day = d.report_date)) AS retained
  FROM a JOIN lags l ON TRUE JOIN days d ON a.day = d.report_date - l.n
  GROUP BY ALL)
SELECT *, 100.0 * retained / cohort AS rate FROM c
