-- CHARGE lines of the tagged feed as payments in currency units.
WITH t AS (SELECT regexp_extract(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code, string_split(line, '|') AS f
      FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$'))
SELECT game_code, strptime(f[3], '%Y-%m-%d %H:%M:%S') AS log_date, f[4] AS sid, f[5] AS id, f[6] AS rid,
       TRY_CAST(f[8] AS INTEGER) AS level, f[9] AS trans_id, TRY_CAST(f[10] AS DOUBLE) * 100 AS gross_amt,
       TRY_CAST(f[10] AS DOUBLE) * 100 AS net_amt, f[11] AS item_id
FROM t WHERE f[1] = 'CHARGE' AND len(f) >= 11 AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND TRY_CAST(f[10] AS DECIMAL(38, 10)) IS NOT NULL
