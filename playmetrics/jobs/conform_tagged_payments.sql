-- Tagged charges in the full payment schema: absent strings '' and numbers 0.
WITH t AS (SELECT regexp_extract(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code,
                  string_split(line, '|') AS f
           FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$'))
SELECT game_code, strptime(f[3], '%Y-%m-%d %H:%M:%S') AS log_date, '' AS package_name, f[4] AS sid, f[5] AS id,
       f[6] AS rid, f[7] AS role_name, TRY_CAST(f[8] AS INTEGER) AS level, f[9] AS trans_id, '' AS channel,
       '' AS pay_channel, TRY_CAST(f[10] AS DOUBLE) * 100 AS gross_amt, TRY_CAST(f[10] AS DOUBLE) * 100 AS net_amt,
       0 AS xu_instock, 0 AS xu_spent, 0 AS xu_topup, '' AS ip, '' AS device, '' AS os, '' AS os_version, '' AS did,
       '' AS resolution, '' AS network, '' AS carrier, 0.0 AS power_amt
FROM t WHERE f[1] = 'CHARGE' AND len(f) >= 11 AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND TRY_CAST(f[10] AS DECIMAL(38, 10)) IS NOT NULL
