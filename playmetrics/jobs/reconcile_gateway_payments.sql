-- Transactions in the gateway files and not in stored payments, and the reverse, per server.
WITH g AS (
  SELECT CAST(regexp_extract(path, '/gateway/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS DATE) AS day, line,
         string_split(line, chr(9)) AS f
  FROM raw_lines WHERE regexp_matches(path, '/gateway/\d{4}-\d{2}-\d{2}/[^/]*$')),
k AS (SELECT a.game_code, g.* FROM g JOIN app_lookup a ON a.appid = TRY_CAST(f[2] AS BIGINT)
      WHERE len(f) >= 34 AND f[27] = 'SUCCESSFUL'),
gt AS (SELECT game_code, f[1] AS trans_id, MIN(f[6]) AS sid, MAX(TRY_CAST(f[34] AS DOUBLE)) AS net FROM k GROUP BY ALL),
pt AS (SELECT game_code, trans_id, MIN(sid) AS sid, MAX(net_amt) AS net FROM payment_log
       WHERE pay_channel = 'gateway' AND trans_id IS NOT NULL GROUP BY ALL),
u AS (SELECT *, 'gateway_only' AS side FROM gt WHERE NOT EXISTS (SELECT 1 FROM pt WHERE pt.game_code = gt.game_code AND pt.trans_id = gt.trans_id)
      UNION ALL SELECT *, 'payments_only' FROM pt WHERE NOT EXISTS (SELECT 1 FROM gt WHERE pt.game_code = gt.game_code AND pt.trans_id = gt.trans_id))
SELECT game_code, COALESCE(sid, '') AS sid, side, COUNT(*) AS missing, SUM(net) AS net_missing FROM u GROUP BY ALL
