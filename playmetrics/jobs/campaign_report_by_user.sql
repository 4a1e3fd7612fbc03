-- Installs carrying an account id per campaign, with the users' whole gross.
WITH e AS (
  SELECT game_code,
         CAST(CASE WHEN feed IN ('push', 'pull') THEN try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 7 HOUR
              ELSE try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') END AS DATE) AS install_day,
         lower(platform) AS platform, media_source, COALESCE(campaign, 'others') AS campaign, tracker_id, user_id
  FROM install_events WHERE user_id IS NOT NULL AND platform IS NOT NULL AND media_source IS NOT NULL AND media_source <> ''),
g AS (SELECT game_code, install_day, platform, media_source, campaign, COUNT(DISTINCT tracker_id) AS installs,
             COUNT(DISTINCT user_id) AS nru0 FROM e GROUP BY ALL),
u AS (SELECT DISTINCT game_code, install_day, platform, media_source, campaign, user_id FROM e),
rv AS (SELECT u.game_code, u.install_day, u.platform, u.media_source, u.campaign, SUM(p.gross_amt) AS revenue
       FROM u JOIN payment_log p ON p.game_code = u.game_code AND p.id = u.user_id GROUP BY ALL)
SELECT g.*, COALESCE(rv.revenue, 0) AS revenue FROM g LEFT JOIN rv USING (game_code, install_day, platform, media_source, campaign)
