-- SDK login JSON of known games as activity in report time.
WITH s AS (
  SELECT line FROM raw_lines WHERE regexp_matches(path, '/sdk/sdk_login/\d{4}-\d{2}-\d{2}/[^/]*$')
    AND json_valid(line) AND json_type(line) = 'OBJECT'),
j AS (SELECT TRY_CAST(json_extract_string(line, '$.gameID') AS BIGINT) AS game_id,
             try_strptime(json_extract_string(line, '$.updatetime'), '%Y-%m-%d %H:%M:%S') AS t, line FROM s)
SELECT g.game_code, j.t + to_hours(g.added_time) AS log_date, json_extract_string(line, '$.userID') AS id,
       json_extract_string(line, '$.userID') AS rid, 'login' AS action,
       lower(json_extract_string(line, '$.device_os')) AS os, json_extract_string(line, '$.os') AS os_version,
       json_extract_string(line, '$.type') AS channel, json_extract_string(line, '$.device_id') AS did,
       json_extract_string(line, '$.device') AS device, json_extract_string(line, '$.package_name') AS package_name
FROM j JOIN game_lookup g ON g.game_id = j.game_id WHERE j.t IS NOT NULL
