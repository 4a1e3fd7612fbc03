-- Cumulative distinct actives by hour per merged server.
WITH m AS (SELECT DISTINCT game_code, id, merge_id FROM server_merges),
ev AS (SELECT x.game_code, CAST(x.log_date AS DATE) AS day, hour(x.log_date) AS h, x.id,
              CASE WHEN COALESCE(trim(COALESCE(m.merge_id, x.sid)), '') = '' THEN 'other' ELSE COALESCE(m.merge_id, x.sid) END AS sid
       FROM activity_log x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid WHERE x.id IS NOT NULL),
g AS (SELECT game_code, day, sid, MIN(h) AS h0 FROM ev GROUP BY ALL),
hrs AS (SELECT g.*, CAST(x.hour AS INTEGER) AS hour FROM g, range(0, 24) x(hour) WHERE x.hour >= g.h0)
SELECT hrs.game_code, hrs.day, hrs.sid, hrs.hour,
       (SELECT COUNT(DISTINCT id) FROM ev WHERE ev.game_code = hrs.game_code AND ev.day = hrs.day
         AND ev.sid = hrs.sid AND ev.h <= hrs.hour) AS users
FROM hrs
