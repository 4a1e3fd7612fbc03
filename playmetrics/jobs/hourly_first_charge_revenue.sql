-- Net revenue by hour and in total of accounts paying for the first time that day.
WITH fp AS (SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS f FROM (
              SELECT game_code, id, log_date FROM payment_log
              UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'charge') u
            WHERE id IS NOT NULL GROUP BY ALL),
s AS (SELECT p.game_code, CAST(p.log_date AS DATE) AS day, hour(p.log_date) AS h, p.net_amt
      FROM payment_log p JOIN fp ON fp.game_code = p.game_code AND fp.id = p.id AND fp.f = CAST(p.log_date AS DATE))
SELECT game_code, day, CAST(h AS VARCHAR) AS hour, SUM(net_amt) AS net FROM s GROUP BY ALL
UNION ALL SELECT game_code, day, 'total', SUM(net_amt) FROM s GROUP BY ALL
