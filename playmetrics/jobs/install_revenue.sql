-- Install rows per day and source, and seven-day net revenue of accounts that installed and registered that day.
WITH reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
e AS (
  SELECT game_code,
         CAST(CASE WHEN feed IN ('push', 'pull') THEN try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 7 HOUR
              ELSE try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') END AS DATE) AS day,
         lower(platform) AS platform, COALESCE(media_source, 'others') AS media_source, user_id
  FROM install_events),
g AS (SELECT game_code, day, platform, media_source, COUNT(*) AS installs FROM e
      WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' GROUP BY ALL),
u AS (SELECT DISTINCT e.game_code, e.day, e.platform, e.media_source, e.user_id FROM e
      JOIN reg r ON r.game_code = e.game_code AND r.id = e.user_id AND r.reg_date = e.day),
rv AS (SELECT u.game_code, u.day, u.platform, u.media_source, SUM(p.net_amt) AS revenue
       FROM u JOIN payment_log p ON p.game_code = u.game_code AND p.id = u.user_id
        AND CAST(p.log_date AS DATE) BETWEEN u.day AND u.day + 6 GROUP BY ALL)
SELECT g.*, COALESCE(rv.revenue, 0) AS revenue FROM g LEFT JOIN rv USING (game_code, day, platform, media_source)
