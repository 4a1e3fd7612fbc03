-- Repeated (log_date, id, net_amt) keys per game and day.
WITH k AS (SELECT game_code, CAST(log_date AS DATE) AS day, log_date, id, net_amt, COUNT(*) AS n FROM payment_log GROUP BY ALL)
SELECT game_code, day, COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(CASE WHEN n > 1 THEN n - 1 ELSE 0 END) AS extra_rows,
       CASE WHEN MIN(n) >= 2 THEN 'error' ELSE 'warning' END AS level
FROM k GROUP BY ALL HAVING COUNT(*) FILTER (WHERE n > 1) > 0
