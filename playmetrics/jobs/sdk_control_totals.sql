-- Daily SDK actives, payers and truncated revenue times rate per game.
WITH s AS (
  SELECT CASE WHEN path LIKE '%/sdk/sdk_login/%' THEN 'login' ELSE 'charge' END AS kind, line
  FROM raw_lines WHERE regexp_matches(path, '/sdk/sdk_(login|charge)/\d{4}-\d{2}-\d{2}/[^/]*$')
    AND json_valid(line) AND json_type(line) = 'OBJECT'),
j AS (SELECT kind, TRY_CAST(json_extract_string(line, '$.gameID') AS BIGINT) AS game_id,
             try_strptime(json_extract_string(line, '$.updatetime'), '%Y-%m-%d %H:%M:%S') AS t,
             json_extract_string(line, '$.userID') AS uid, json_extract_string(line, '$.resultCode') AS rc,
             TRY_CAST(json_extract_string(line, '$.pmcNetChargeAmt') AS DOUBLE) AS net FROM s),
x AS (SELECT g.game_code, j.t + to_hours(g.added_time) AS ts, g.change_rate, j.* FROM j JOIN game_lookup g USING (game_id)
      WHERE j.t IS NOT NULL)
SELECT game_code, CAST(ts AS DATE) AS day, COUNT(DISTINCT uid) FILTER (WHERE kind = 'login') AS active,
       COUNT(DISTINCT uid) FILTER (WHERE kind = 'charge' AND rc = '1') AS payers,
       COALESCE(trunc(SUM(net) FILTER (WHERE kind = 'charge' AND rc = '1')) * MAX(change_rate), 0) AS revenue
FROM x GROUP BY ALL
