-- Cumulative hourly users as one compact JSON object per game, day and metric.
WITH ev AS (SELECT game_code, CAST(log_date AS DATE) AS day, hour(log_date) AS h, id, 'active' AS metric FROM activity_log WHERE id IS NOT NULL
            UNION ALL SELECT game_code, CAST(log_date AS DATE), hour(log_date), id, 'payer' FROM payment_log WHERE id IS NOT NULL),
f AS (SELECT game_code, day, metric, id, MIN(h) AS h FROM ev GROUP BY ALL),
g AS (SELECT game_code, day, metric, MIN(h) AS h0 FROM f GROUP BY ALL),
hrs AS (SELECT g.*, x.hour FROM g, range(0, 24) x(hour) WHERE x.hour >= g.h0),
c AS (SELECT hrs.game_code, hrs.day, hrs.metric, hrs.hour,
             (SELECT COUNT(*) FROM f WHERE f.game_code = hrs.game_code AND f.day = hrs.day AND f.metric = hrs.metric
               AND f.h <= hrs.hour) AS users FROM hrs)
SELECT game_code, day, metric,
       '{' || string_agg('"' || CAST(hour AS VARCHAR) || '":' || CAST(users AS VARCHAR), ',' ORDER BY hour) || '}' AS value,
       MAX(users) AS max_users
FROM c GROUP BY ALL
