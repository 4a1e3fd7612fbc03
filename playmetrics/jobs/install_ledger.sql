-- Each tracked device once: earliest primary install or reinstall, else earliest app open.
WITH n AS (
  SELECT game_code, tracker_id, feed, lower(platform) AS platform, media_source, campaign,
         CASE WHEN feed IN ('push', 'pull') THEN try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 7 HOUR
              ELSE try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') END AS install_time,
         CASE WHEN feed IN ('push', 'pull') AND event_type IN ('install', 'reinstall') THEN 0 ELSE 1 END AS pri
  FROM install_events WHERE (feed IN ('push', 'pull') AND event_type IN ('install', 'reinstall')) OR feed = 'open'),
r AS (SELECT *, row_number() OVER (PARTITION BY game_code, tracker_id ORDER BY pri, install_time NULLS LAST) AS rn FROM n)
SELECT game_code, tracker_id, feed, install_time FROM r WHERE rn = 1
