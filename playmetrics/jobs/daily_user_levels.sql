-- Last level per account and day (greatest level on a time tie).
SELECT game_code, CAST(log_date AS DATE) AS day, id, arg_max(level, (log_date, level)) AS level, MAX(log_date) AS log_date
FROM activity_log WHERE id IS NOT NULL AND level IS NOT NULL GROUP BY ALL
