-- Each distinct (game, server) with its one-hop merge target.
WITH m AS (SELECT DISTINCT game_code, id, merge_id FROM server_merges),
x AS (SELECT DISTINCT game_code, sid FROM activity_log)
SELECT x.game_code, x.sid, COALESCE(m.merge_id, x.sid) AS server
FROM x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid
