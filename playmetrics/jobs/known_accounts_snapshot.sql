-- First-seen and first-paid day per account.
SELECT game_code, id,
       MIN(CASE WHEN s THEN CAST(log_date AS DATE) END) AS first_seen,
       MIN(CASE WHEN NOT s THEN CAST(log_date AS DATE) END) AS first_paid
FROM (SELECT game_code, id, log_date, TRUE AS s FROM activity_log
      UNION ALL SELECT game_code, id, log_date, kind = 'login' FROM account_history WHERE kind IN ('login', 'charge')
      UNION ALL SELECT game_code, id, log_date, FALSE FROM payment_log) u
WHERE id IS NOT NULL GROUP BY ALL
