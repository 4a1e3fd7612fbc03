-- Accounts known by 2026-03-31 and not active after it.
WITH l AS (SELECT game_code, id, log_date, device, TRUE AS act FROM activity_log WHERE id IS NOT NULL
           UNION ALL SELECT game_code, id, log_date, NULL, FALSE FROM account_history WHERE kind = 'login' AND id IS NOT NULL),
k AS (SELECT game_code, id, MIN(log_date) AS first_login, MAX(log_date) AS last_login FROM l
      WHERE CAST(log_date AS DATE) <= DATE '2026-03-31' GROUP BY ALL),
lapsed AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM activity_log a WHERE a.game_code = k.game_code AND a.id = k.id
                                             AND CAST(a.log_date AS DATE) > DATE '2026-03-31'))
SELECT lapsed.*,
  COALESCE((SELECT SUM(gross_amt) FROM payment_log p WHERE p.game_code = lapsed.game_code AND p.id = lapsed.id
            AND CAST(p.log_date AS DATE) <= DATE '2026-03-31'), 0) AS revenue
FROM lapsed
