-- Distinct (os, channel) pairs with their report groups.
WITH d AS (SELECT DISTINCT os, channel FROM activity_log)
SELECT os, channel,
  CASE WHEN os IS NULL OR trim(os) = '' THEN 'other'
       WHEN lower(trim(os)) LIKE '%android%' THEN 'android'
       WHEN lower(trim(os)) LIKE '%ios%' OR lower(trim(os)) LIKE '%iphone%' THEN 'ios'
       ELSE lower(trim(os)) END AS os_group,
  CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'other'
       WHEN length(channel) - length(replace(channel, '.', '')) = 1 THEN split_part(channel, '.', 1)
       ELSE channel END AS channel_group
FROM d
