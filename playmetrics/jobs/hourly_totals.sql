-- Hourly net revenue, new accounts and first payers, plus a daily total row.
WITH fs AS (SELECT game_code, id, MIN(log_date) AS t FROM (
              SELECT game_code, id, log_date FROM activity_log
              UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
            WHERE id IS NOT NULL GROUP BY ALL),
fp AS (SELECT game_code, id, MIN(log_date) AS t FROM (
              SELECT game_code, id, log_date FROM payment_log
              UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'charge') u
            WHERE id IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT game_code, CAST(log_date AS DATE) AS day FROM activity_log
         UNION SELECT DISTINCT game_code, CAST(log_date AS DATE) FROM payment_log),
h AS (SELECT d.game_code, d.day, x.h,
             COALESCE((SELECT SUM(net_amt) FROM payment_log p WHERE p.game_code = d.game_code
                        AND CAST(p.log_date AS DATE) = d.day AND hour(p.log_date) = x.h), 0) AS net,
             (SELECT COUNT(*) FROM fs WHERE fs.game_code = d.game_code AND CAST(fs.t AS DATE) = d.day AND hour(fs.t) = x.h) AS new_users,
             (SELECT COUNT(*) FROM fp WHERE fp.game_code = d.game_code AND CAST(fp.t AS DATE) = d.day AND hour(fp.t) = x.h) AS new_payers
      FROM days d, range(0, 24) x(h))
SELECT game_code, day, CAST(h AS VARCHAR) AS hour, net, new_users, new_payers FROM h
WHERE net <> 0 OR new_users <> 0 OR new_payers <> 0
UNION ALL
SELECT game_code, day, 'total', SUM(net), SUM(new_users), SUM(new_payers) FROM h GROUP BY ALL
