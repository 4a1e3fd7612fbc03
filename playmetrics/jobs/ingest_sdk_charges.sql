-- SDK charge JSON of known games as payments in report time and local currency.
WITH s AS (
  SELECT line FROM raw_lines WHERE regexp_matches(path, '/sdk/sdk_charge/\d{4}-\d{2}-\d{2}/[^/]*$')
    AND json_valid(line) AND json_type(line) = 'OBJECT'),
j AS (SELECT TRY_CAST(json_extract_string(line, '$.gameID') AS BIGINT) AS game_id,
             try_strptime(json_extract_string(line, '$.updatetime'), '%Y-%m-%d %H:%M:%S') AS t, line FROM s)
SELECT g.game_code, j.t + to_hours(g.added_time) AS log_date, json_extract_string(line, '$.userID') AS id,
       json_extract_string(line, '$.transactionID') AS trans_id, json_extract_string(line, '$.pmcID') AS pay_channel,
       TRY_CAST(json_extract_string(line, '$.pmcGrossChargeAmt') AS DOUBLE) * g.change_rate AS gross_amt,
       TRY_CAST(json_extract_string(line, '$.pmcNetChargeAmt') AS DOUBLE) * g.change_rate AS net_amt
FROM j JOIN game_lookup g ON g.game_id = j.game_id WHERE j.t IS NOT NULL
