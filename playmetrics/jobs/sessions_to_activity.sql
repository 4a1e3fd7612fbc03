-- LOGOUT lines as sessions, one row per day touched by the login or the logout.
WITH t AS (SELECT regexp_extract(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code, string_split(line, '|') AS f
      FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$')),
s AS (SELECT game_code, f[5] AS id, strptime(f[3], '%Y-%m-%d %H:%M:%S') AS logout, TRY_CAST(f[15] AS BIGINT) AS secs
      FROM t WHERE f[1] = 'LOGOUT' AND len(f) >= 26 AND TRY_CAST(f[15] AS BIGINT) IS NOT NULL
        AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL),
s2 AS (SELECT *, logout - to_seconds(secs) AS login FROM s),
d AS (SELECT *, CAST(login AS DATE) AS day FROM s2
      UNION ALL SELECT *, CAST(logout AS DATE) FROM s2 WHERE CAST(logout AS DATE) <> CAST(login AS DATE))
SELECT game_code, id, day, CASE WHEN CAST(login AS DATE) = day THEN login ELSE logout END AS log_date,
       secs AS online_time
FROM d
