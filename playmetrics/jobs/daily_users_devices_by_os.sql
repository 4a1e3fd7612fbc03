-- Distinct accounts and devices per day and raw OS value.
SELECT game_code, CAST(log_date AS DATE) AS day, COALESCE(lower(trim(os)), '') AS os_key, COUNT(DISTINCT id) AS users,
       COUNT(DISTINCT CASE WHEN did IS NOT NULL AND trim(did) <> '' THEN upper(did) END) AS devices
FROM activity_log GROUP BY ALL
