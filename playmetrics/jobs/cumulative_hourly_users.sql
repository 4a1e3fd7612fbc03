-- Distinct accounts from midnight through each hour, from the day's first hour to 23.
WITH ev AS (SELECT game_code, CAST(log_date AS DATE) AS day, hour(log_date) AS h, id, 'active' AS metric FROM activity_log WHERE id IS NOT NULL
            UNION ALL SELECT game_code, CAST(log_date AS DATE), hour(log_date), id, 'payer' FROM payment_log WHERE id IS NOT NULL),
g AS (SELECT game_code, day, metric, MIN(h) AS h0 FROM ev GROUP BY ALL),
hrs AS (SELECT g.*, CAST(x.hour AS INTEGER) AS hour FROM g, range(0, 24) x(hour) WHERE x.hour >= g.h0)
SELECT hrs.game_code, hrs.day, hrs.metric, hrs.hour,
       (SELECT COUNT(DISTINCT id) FROM ev WHERE ev.game_code = hrs.game_code AND ev.day = hrs.day
         AND ev.metric = hrs.metric AND ev.h <= hrs.hour) AS users
FROM hrs
