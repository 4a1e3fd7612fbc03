-- Installs in one schema: report-time install time and comparable device ids.
WITH ni AS (
  SELECT game_code, feed, event_type, app_id, tracker_id, lower(platform) AS platform,
         CASE WHEN feed IN ('push', 'pull') THEN try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 7 HOUR
              ELSE try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') END AS install_time,
         CASE WHEN lower(platform) = 'android' OR trim(COALESCE(idfa, '')) = '' THEN NULL ELSE upper(replace(idfa, '_', '-')) END AS idfa,
         CASE WHEN lower(platform) = 'ios' OR trim(COALESCE(android_id, '')) = '' THEN NULL ELSE upper(replace(android_id, '_', '-')) END AS android_id,
         CASE WHEN lower(platform) = 'ios' OR trim(COALESCE(advertising_id, '')) = '' THEN NULL ELSE upper(replace(advertising_id, '_', '-')) END AS advertising_id,
         media_source, campaign, platform AS raw_platform
  FROM install_events)
SELECT game_code, feed, event_type, app_id, tracker_id, platform, install_time, idfa, android_id, advertising_id,
       media_source, campaign FROM ni
