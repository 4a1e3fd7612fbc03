-- Daily actives per merged server as one compact JSON object per game and day, keys in code-point order.
WITH m AS (SELECT DISTINCT game_code, id, merge_id FROM server_merges),
a AS (SELECT x.game_code, CAST(x.log_date AS DATE) AS day, x.id,
             CASE WHEN COALESCE(trim(COALESCE(m.merge_id, x.sid)), '') = '' THEN 'other' ELSE COALESCE(m.merge_id, x.sid) END AS sid
      FROM activity_log x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid WHERE x.id IS NOT NULL),
s AS (SELECT game_code, day, sid, COUNT(DISTINCT id) AS n FROM a GROUP BY ALL)
SELECT game_code, day,
       '{' || string_agg('"' || sid || '":' || CAST(n AS VARCHAR), ',' ORDER BY sid COLLATE C) || '}' AS value,
       COUNT(*) AS groups
FROM s GROUP BY ALL
