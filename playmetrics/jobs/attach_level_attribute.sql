-- Latest level within the week ending 2026-03-15 per active account.
WITH w AS (SELECT * FROM activity_log WHERE id IS NOT NULL
           AND CAST(log_date AS DATE) BETWEEN DATE '2026-03-09' AND DATE '2026-03-15')
SELECT game_code, id, arg_max(level, (log_date, level)) FILTER (WHERE level IS NOT NULL) AS level,
       COUNT(DISTINCT CAST(log_date AS DATE)) AS active_days
FROM w GROUP BY ALL
