-- The day so far on every merged server: cumulative users, and each hour's revenue, new accounts and first payers.
WITH m AS (SELECT game_code, id, MIN(merge_id) AS target FROM server_merges GROUP BY ALL),
a AS (SELECT x.game_code, x.id, x.log_date, COALESCE(NULLIF(trim(COALESCE(m.target, x.sid)), ''), 'other') AS sid
      FROM activity_log x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid),
p AS (SELECT x.game_code, x.id, x.log_date, x.net_amt, COALESCE(NULLIF(trim(COALESCE(m.target, x.sid)), ''), 'other') AS sid
      FROM payment_log x LEFT JOIN m ON m.game_code = x.game_code AND m.id = x.sid),
nu AS (SELECT game_code, log_date, sid FROM (
         SELECT *, row_number() OVER (PARTITION BY game_code, id ORDER BY log_date, old, sid) AS rn FROM (
           SELECT game_code, id, log_date, 0 AS old, sid FROM a UNION ALL
           SELECT game_code, id, log_date, 1, 'other' FROM account_history WHERE kind = 'login') u WHERE id IS NOT NULL) r WHERE rn = 1),
np AS (SELECT game_code, id, log_date, sid FROM (
         SELECT *, row_number() OVER (PARTITION BY game_code, id ORDER BY log_date, old, sid) AS rn FROM (
           SELECT game_code, id, log_date, 0 AS old, sid FROM p UNION ALL
           SELECT game_code, id, log_date, 1, 'other' FROM account_history WHERE kind = 'charge') u WHERE id IS NOT NULL) r WHERE rn = 1),
days AS (SELECT game_code, CAST(log_date AS DATE) AS day FROM a UNION SELECT game_code, CAST(log_date AS DATE) FROM p),
servers AS (SELECT * FROM (SELECT game_code, CAST(log_date AS DATE) AS day, sid FROM a UNION SELECT game_code, CAST(log_date AS DATE), sid FROM p
            UNION SELECT game_code, CAST(log_date AS DATE), sid FROM nu UNION SELECT game_code, CAST(log_date AS DATE), sid FROM np) s
            SEMI JOIN days USING (game_code, day)),
spine AS (SELECT *, CAST(h AS INTEGER) AS hour FROM servers, range(0, 24) x(h)),
act AS (SELECT s.game_code, s.day, s.sid, s.hour, COUNT(DISTINCT id) AS n FROM spine s JOIN a ON a.game_code = s.game_code
        AND a.sid = s.sid AND CAST(a.log_date AS DATE) = s.day AND hour(a.log_date) <= s.hour GROUP BY ALL),
pay AS (SELECT s.game_code, s.day, s.sid, s.hour, COUNT(DISTINCT id) AS n FROM spine s JOIN p ON p.game_code = s.game_code
        AND p.sid = s.sid AND CAST(p.log_date AS DATE) = s.day AND hour(p.log_date) <= s.hour GROUP BY ALL),
net AS (SELECT p.game_code, CAST(p.log_date AS DATE) AS day, p.sid, hour(p.log_date) AS hour, SUM(net_amt) AS net,
               SUM(net_amt) FILTER (CAST(np.log_date AS DATE) = CAST(p.log_date AS DATE)) AS first_net
        FROM p LEFT JOIN np ON np.game_code = p.game_code AND np.id = p.id GROUP BY ALL),
u AS (SELECT game_code, CAST(log_date AS DATE) AS day, sid, hour(log_date) AS hour, COUNT(*) AS n FROM nu GROUP BY ALL),
f AS (SELECT game_code, CAST(log_date AS DATE) AS day, sid, hour(log_date) AS hour, COUNT(*) AS n FROM np GROUP BY ALL)
SELECT s.game_code, s.day, s.sid, s.hour, COALESCE(act.n, 0) AS active, COALESCE(pay.n, 0) AS payers, COALESCE(net.net, 0) AS net,
       COALESCE(u.n, 0) AS new_users, COALESCE(f.n, 0) AS new_payers, COALESCE(net.first_net, 0) AS first_net
FROM spine s LEFT JOIN act USING (game_code, day, sid, hour) LEFT JOIN pay USING (game_code, day, sid, hour)
     LEFT JOIN net USING (game_code, day, sid, hour) LEFT JOIN u USING (game_code, day, sid, hour) LEFT JOIN f USING (game_code, day, sid, hour)
