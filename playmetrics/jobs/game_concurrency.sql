-- Servers summed per sample time, then daily mean and peak.
SELECT game_code, CAST(log_date AS DATE) AS day, AVG(total) AS acu, MAX(total) AS pcu
FROM (SELECT game_code, log_date, SUM(ccu) AS total FROM ccu_log WHERE ccu IS NOT NULL GROUP BY game_code, log_date) t
GROUP BY game_code, CAST(log_date AS DATE)
