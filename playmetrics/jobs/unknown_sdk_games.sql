-- SDK game ids missing from the game master table.
WITH s AS (SELECT CAST(regexp_extract(path, '/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS DATE) AS day,
                  TRY_CAST(json_extract_string(line, '$.gameID') AS BIGINT) AS game_id
           FROM raw_lines WHERE regexp_matches(path, '/sdk/sdk_(login|charge)/\d{4}-\d{2}-\d{2}/[^/]*$')
             AND json_valid(line) AND json_type(line) = 'OBJECT')
SELECT game_id, COUNT(*) AS lines, MIN(day) AS first_day, MAX(day) AS last_day FROM s
WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM game_lookup) GROUP BY ALL
