-- LOGIN and LOGOUT lines of the tagged feed as activity rows.
WITH t AS (SELECT regexp_extract(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code, string_split(line, '|') AS f
      FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$'))
SELECT game_code, strptime(f[3], '%Y-%m-%d %H:%M:%S') AS log_date, f[4] AS sid, f[5] AS id, f[6] AS rid,
       f[7] AS role_name, TRY_CAST(f[8] AS INTEGER) AS level, f[13] AS did, f[14] AS os, lower(f[1]) AS action,
       CASE WHEN f[1] = 'LOGOUT' THEN TRY_CAST(f[15] AS BIGINT) ELSE 0 END AS online_time
FROM t WHERE f[1] IN ('LOGIN', 'LOGOUT') AND len(f) >= 26 AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
