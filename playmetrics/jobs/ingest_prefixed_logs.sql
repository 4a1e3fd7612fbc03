-- Bracket-time prefixed lines with embedded JSON as login and recharge records.
WITH t AS (
  SELECT regexp_extract(path, '/([^/]+)/prefixed/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code,
         try_strptime(regexp_extract(line, '^\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S') AS log_date,
         regexp_extract(substr(line, 1, strpos(line, ',{') - 1), '(\S+)$', 1) AS record,
         substr(line, strpos(line, ',{') + 1) AS body
  FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/prefixed/(\d{4}-\d{2}-\d{2})/[^/]*$') AND strpos(line, ',{') > 0)
SELECT game_code, log_date, record, json_extract_string(body, '$.server') AS sid,
       json_extract_string(body, '$.user') AS id, lower(json_extract_string(body, '$.os_name')) AS os,
       TRY_CAST(json_extract_string(body, '$.level') AS INTEGER) AS level,
       CASE WHEN record = 'recharge' THEN TRY_CAST(json_extract_string(body, '$.cash') AS DOUBLE) END AS amount
FROM t WHERE log_date IS NOT NULL AND record IN ('login', 'recharge') AND json_valid(body)
  AND json_type(body) = 'OBJECT'
