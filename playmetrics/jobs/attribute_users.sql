-- New accounts matched to installs on any shared device id.
WITH ni AS (
  SELECT game_code, feed, event_type, app_id, tracker_id, lower(platform) AS platform,
         CASE WHEN feed IN ('push', 'pull') THEN try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 7 HOUR
              ELSE try_strptime(install_time, '%Y-%m-%d %H:%M:%S.%g') END AS install_time,
         CASE WHEN lower(platform) = 'android' OR trim(COALESCE(idfa, '')) = '' THEN NULL ELSE upper(replace(idfa, '_', '-')) END AS idfa,
         CASE WHEN lower(platform) = 'ios' OR trim(COALESCE(android_id, '')) = '' THEN NULL ELSE upper(replace(android_id, '_', '-')) END AS android_id,
         CASE WHEN lower(platform) = 'ios' OR trim(COALESCE(advertising_id, '')) = '' THEN NULL ELSE upper(replace(advertising_id, '_', '-')) END AS advertising_id,
         media_source, campaign, platform AS raw_platform
  FROM install_events),
reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
acc AS (SELECT DISTINCT r.game_code, r.id, r.reg_date, upper(replace(a.did, '_', '-')) AS mid
        FROM reg r JOIN activity_log a ON a.game_code = r.game_code AND a.id = r.id AND CAST(a.log_date AS DATE) = r.reg_date
        WHERE r.reg_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' AND a.did IS NOT NULL AND trim(a.did) <> ''),
att AS (SELECT DISTINCT acc.game_code, acc.id, acc.reg_date, ni.tracker_id, ni.install_time, ni.raw_platform AS platform,
               ni.media_source, ni.campaign
        FROM acc JOIN ni ON ni.game_code = acc.game_code
         AND (acc.mid = ni.idfa OR acc.mid = ni.android_id OR acc.mid = ni.advertising_id OR acc.mid = ni.tracker_id))
SELECT * FROM att
