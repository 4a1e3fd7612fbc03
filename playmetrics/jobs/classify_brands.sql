-- Device brand per distinct (os, device).
WITH d AS (SELECT DISTINCT os, device FROM activity_log)
SELECT os, device,
  CASE WHEN lower(trim(os)) IN ('ios', 'iphone', 'iphone os') THEN 'apple'
       WHEN strpos(device, 'Build.BRAND=') > 0 THEN lower(regexp_extract(device, 'Build\.BRAND=([^;]*)', 1))
       WHEN starts_with(device, 'SM-') THEN 'samsung'
       WHEN starts_with(device, 'Redmi') OR starts_with(device, 'M2') THEN 'xiaomi'
       WHEN starts_with(device, 'CPH') THEN 'oppo'
       WHEN starts_with(device, 'RMX') THEN 'realme'
       WHEN starts_with(device, 'vivo') THEN 'vivo'
       WHEN starts_with(device, 'Pixel') THEN 'google'
       WHEN starts_with(device, 'iPhone') OR starts_with(device, 'iPad') THEN 'apple'
       ELSE '' END AS brand
FROM d
