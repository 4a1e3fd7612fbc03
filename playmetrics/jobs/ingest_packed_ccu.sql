-- Packed CCU lines: valid platform counts summed, time floored to the minute in report time.
WITH t AS (
  SELECT regexp_extract(path, '/([^/]+)/ccu/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code, string_split(line, chr(9)) AS f
  FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/ccu/(\d{4}-\d{2}-\d{2})/[^/]*$')),
k AS (SELECT game_code, TRY_CAST(f[1] AS BIGINT) AS ep, f[2] AS sid, f[3] AS lst FROM t
      WHERE len(f) >= 3 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
SELECT game_code, make_timestamp((ep - (ep % 60) + 25200) * 1000000) AS log_date, sid,
       COALESCE((SELECT SUM(TRY_CAST(string_split(e, ':')[2] AS BIGINT)) FROM unnest(string_split(lst, ',')) u(e)
                 WHERE len(string_split(e, ':')) = 2 AND TRY_CAST(string_split(e, ':')[2] AS BIGINT) IS NOT NULL), 0) AS ccu
FROM k
