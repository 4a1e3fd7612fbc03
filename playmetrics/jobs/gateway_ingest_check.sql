-- Stored gateway revenue per game and day against the deduplicated, date-filtered gateway feed.
WITH g AS (
  SELECT CAST(regexp_extract(path, '/gateway/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS DATE) AS fday, line,
         string_split(line, chr(9)) AS f
  FROM raw_lines WHERE regexp_matches(path, '/gateway/\d{4}-\d{2}-\d{2}/[^/]*$')),
k AS (SELECT a.game_code, f[1] AS trans_id, try_strptime(f[24], '%Y-%m-%d %H:%M:%S') AS t,
             TRY_CAST(f[34] AS DOUBLE) AS net, line
      FROM g JOIN app_lookup a ON a.appid = TRY_CAST(f[2] AS BIGINT)
      WHERE len(f) >= 34 AND f[27] = 'SUCCESSFUL' AND starts_with(f[1], strftime(fday, '%Y%m%d'))),
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_code, trans_id ORDER BY t NULLS LAST, line) AS rn FROM k) WHERE rn = 1),
feed AS (SELECT game_code, CAST(t AS DATE) AS day, SUM(net) AS feed_net, COUNT(*) AS feed_tx FROM fd GROUP BY ALL),
sp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_code, trans_id ORDER BY log_date, net_amt) AS rn
                      FROM payment_log WHERE pay_channel = 'gateway') WHERE rn = 1),
st AS (SELECT game_code, CAST(log_date AS DATE) AS day, SUM(net_amt) AS stored_net, COUNT(*) AS stored_tx FROM sp GROUP BY ALL)
SELECT COALESCE(feed.game_code, st.game_code) AS game_code, COALESCE(feed.day, st.day) AS day,
       COALESCE(feed_net, 0) AS feed_net, COALESCE(stored_net, 0) AS stored_net, COALESCE(feed_tx, 0) AS feed_tx,
       COALESCE(stored_tx, 0) AS stored_tx, COALESCE(stored_net, 0) - COALESCE(feed_net, 0) AS diff
FROM feed FULL JOIN st ON feed.game_code = st.game_code AND feed.day = st.day
