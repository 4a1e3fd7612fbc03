-- Monthly installs per raw media source.
SELECT game_code,
       CAST(date_trunc('month', try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 7 HOUR) AS DATE) AS month,
       CASE WHEN media_source IS NULL OR trim(media_source) = '' THEN 'organic' ELSE lower(trim(media_source)) END AS source,
       COUNT(DISTINCT tracker_id) AS installs, COUNT(*) AS rows
FROM install_events WHERE event_type IN ('install', 'reinstall') GROUP BY ALL
