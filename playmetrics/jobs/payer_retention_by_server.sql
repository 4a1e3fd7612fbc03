-- First-payment-day (account, merged server) pairs paying again on the same server on the report day.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
lags AS (SELECT * FROM (VALUES (1), (3), (7), (14), (30)) t(n)),
fp AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS first_paid FROM (
    SELECT game_code, id, log_date FROM payment_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'charge') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
m AS (SELECT DISTINCT game_code, id, merge_id FROM server_merges),
p AS (SELECT DISTINCT x.game_code, x.id, CAST(x.log_date AS DATE) AS day, CASE WHEN COALESCE(trim(COALESCE(m.merge_id, x.sid)), '') = '' THEN 'other' ELSE COALESCE(m.merge_id, x.sid) END AS sid
      FROM payment_log x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid WHERE x.id IS NOT NULL),
coh AS (SELECT p.* FROM p JOIN fp f ON f.game_code = p.game_code AND f.id = p.id AND f.first_paid = p.day),
c AS (
  SELECT coh.game_code, d.report_date, 'a' || l.n AS timing, coh.sid, COUNT(*) AS cohort,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM p b WHERE b.game_code = coh.game_code AND b.id = coh.id
                                        AND b.sid = coh.sid AND b.day = d.report_date)) AS retained
  FROM coh JOIN lags l ON TRUE JOIN days d ON coh.day = d.report_date - l.n
  GROUP BY ALL)
SELECT *, 100.0 * retained / cohort AS rate FROM c
