-- Tagged charges with the smallest account owning their role.
WITH t AS (SELECT regexp_extract(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code,
                  string_split(line, '|') AS f
           FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$')),
r AS (SELECT game_code, rid, MIN(id) AS account FROM activity_log WHERE rid IS NOT NULL AND id IS NOT NULL GROUP BY ALL)
SELECT t.game_code, f[9] AS trans_id, f[6] AS rid, r.account
FROM t LEFT JOIN r ON r.game_code = t.game_code AND r.rid = f[6]
WHERE f[1] = 'CHARGE' AND len(f) >= 11
