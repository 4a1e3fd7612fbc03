-- Registration-day (account, channel) pairs active on the same channel on the report day.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
lags AS (SELECT * FROM (VALUES (1), (3), (7), (14), (30)) t(n)),
reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
a AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS day,
             CASE WHEN trim(COALESCE(channel, '')) = '' THEN 'other' ELSE channel END AS channel
      FROM activity_log WHERE id IS NOT NULL),
coh AS (SELECT a.* FROM a JOIN reg r ON r.game_code = a.game_code AND r.id = a.id AND r.reg_date = a.day),
c AS (
  SELECT coh.game_code, d.report_date, 'a' || l.n AS timing, coh.channel, COUNT(*) AS cohort,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.game_code = coh.game_code AND b.id = coh.id
                                        AND b.channel = coh.channel AND b.day = d.report_date)) AS retained
  FROM coh JOIN lags l ON TRUE JOIN days d ON coh.day = d.report_date - l.n
  GROUP BY ALL)
SELECT *, 100.0 * retained / cohort AS rate FROM c
