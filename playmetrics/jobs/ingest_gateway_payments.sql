-- Deduplicated successful gateway payments dated on their folder day.
WITH g AS (
  SELECT CAST(regexp_extract(path, '/gateway/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS DATE) AS day, line,
         string_split(line, chr(9)) AS f
  FROM raw_lines WHERE regexp_matches(path, '/gateway/\d{4}-\d{2}-\d{2}/[^/]*$')),
k AS (
  SELECT a.game_code, f[1] AS trans_id, try_strptime(f[24], '%Y-%m-%d %H:%M:%S') AS log_date, f[3] AS id,
         f[6] AS sid, TRY_CAST(f[16] AS DOUBLE) AS gross_amt, TRY_CAST(f[34] AS DOUBLE) AS net_amt, line
  FROM g JOIN app_lookup a ON a.appid = TRY_CAST(f[2] AS BIGINT)
  WHERE len(f) >= 34 AND f[27] = 'SUCCESSFUL' AND starts_with(f[1], strftime(day, '%Y%m%d'))),
r AS (SELECT *, row_number() OVER (PARTITION BY game_code, trans_id ORDER BY log_date NULLS LAST, line) AS rn FROM k)
SELECT game_code, trans_id, log_date, id, sid, gross_amt, net_amt FROM r WHERE rn = 1
