-- Tagged-feed lines per game and folder day: read, kept as activity, kept as charges, dropped.
WITH t AS (SELECT regexp_extract(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code,
                  CAST(regexp_extract(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$', 2) AS DATE) AS folder_day,
                  string_split(line, '|') AS f
           FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$')),
k AS (SELECT game_code, folder_day,
             f[1] IN ('LOGIN', 'LOGOUT') AND len(f) >= 26 AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL AS act,
             f[1] = 'CHARGE' AND len(f) >= 11 AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND TRY_CAST(f[10] AS DECIMAL(38, 10)) IS NOT NULL AS chg
      FROM t)
SELECT game_code, folder_day, COUNT(*) AS lines, COUNT(*) FILTER (WHERE act) AS activity,
       COUNT(*) FILTER (WHERE chg) AS charges, COUNT(*) FILTER (WHERE NOT act AND NOT chg) AS dropped
FROM k GROUP BY ALL
