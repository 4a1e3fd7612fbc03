-- Nested CCU documents as distinct per-server samples.
WITH g AS (SELECT unnest(group_server) AS g FROM ccu_docs),
s AS (SELECT g.unixtime AS ut, g.product_code AS pc, unnest(g.server_list) AS s FROM g WHERE g IS NOT NULL)
SELECT DISTINCT lower(pc) AS game_code, make_timestamp(CAST(ut + 25200 AS BIGINT) * 1000000) AS log_date,
       s.server_id AS sid, TRY_CAST(s.online AS BIGINT) AS ccu
FROM s WHERE s IS NOT NULL
