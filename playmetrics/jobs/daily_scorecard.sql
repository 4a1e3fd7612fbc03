-- One row per game and day having activity, payments and CCU samples.
WITH a AS (SELECT game_code, CAST(log_date AS DATE) AS day, COUNT(DISTINCT id) AS active FROM activity_log GROUP BY ALL),
p AS (SELECT game_code, CAST(log_date AS DATE) AS day, COUNT(DISTINCT id) AS payers, SUM(net_amt) AS net,
             SUM(gross_amt) AS gross FROM payment_log GROUP BY ALL),
c AS (SELECT game_code, CAST(log_date AS DATE) AS day, MAX(total) AS pcu, AVG(total) AS acu
      FROM (SELECT game_code, log_date, SUM(ccu) AS total FROM ccu_log WHERE ccu IS NOT NULL GROUP BY ALL) GROUP BY ALL),
fs AS (SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS day FROM (
         SELECT game_code, id, log_date FROM activity_log
         UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') WHERE id IS NOT NULL GROUP BY ALL),
fp AS (SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS day FROM (
         SELECT game_code, id, log_date FROM payment_log
         UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'charge') WHERE id IS NOT NULL GROUP BY ALL)
SELECT a.game_code, a.day, a.active, p.payers, p.net, p.gross, c.pcu, c.acu,
       (SELECT COUNT(*) FROM fs WHERE fs.game_code = a.game_code AND fs.day = a.day) AS new_users,
       (SELECT COUNT(*) FROM fp WHERE fp.game_code = a.game_code AND fp.day = a.day) AS new_payers
FROM a JOIN p USING (game_code, day) JOIN c USING (game_code, day)
