-- Mean and peak of raw samples per merged server and day.
WITH m AS (SELECT DISTINCT game_code, id, merge_id FROM server_merges),
x AS (SELECT * FROM ccu_log WHERE ccu IS NOT NULL)
SELECT x.game_code, CAST(x.log_date AS DATE) AS day, CASE WHEN COALESCE(trim(COALESCE(m.merge_id, x.sid)), '') = '' THEN 'other' ELSE COALESCE(m.merge_id, x.sid) END AS sid, AVG(x.ccu) AS acu, MAX(x.ccu) AS pcu
FROM x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid
GROUP BY ALL
