-- Net revenue by account and pay day with the registration day.
WITH reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id)
SELECT p.game_code, p.id, r.reg_date, CAST(p.log_date AS DATE) AS pay_date, SUM(p.net_amt) AS net
FROM payment_log p LEFT JOIN reg r USING (game_code, id) WHERE p.id IS NOT NULL GROUP BY ALL
