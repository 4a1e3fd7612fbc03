-- Distinct installed devices per day, platform, media group and campaign.
WITH ml AS (SELECT media_source AS k, MIN(source) AS source FROM media_lookup GROUP BY ALL)
SELECT e.game_code, CAST(try_strptime(e.install_time, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 7 HOUR AS DATE) AS day,
       lower(e.platform) AS platform, COALESCE(ml.source, 'others') AS source,
       CASE WHEN e.campaign IS NULL OR e.campaign = '' THEN 'others' ELSE e.campaign END AS campaign,
       COUNT(DISTINCT e.tracker_id) AS installs
FROM install_events e LEFT JOIN ml ON ml.k = replace(lower(e.media_source), ' ', '')
WHERE e.feed IN ('push', 'pull') AND e.event_type = 'install'
GROUP BY ALL
