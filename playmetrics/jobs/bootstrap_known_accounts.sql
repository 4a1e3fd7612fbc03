-- First login and first charge per account from the historical export up to the cut-off.
SELECT game_code, id,
       MIN(CASE WHEN kind = 'login' THEN CAST(log_date AS DATE) END) AS first_login,
       MIN(CASE WHEN kind = 'charge' THEN CAST(log_date AS DATE) END) AS first_charge
FROM account_history WHERE CAST(log_date AS DATE) <= DATE '2025-12-31' AND id IS NOT NULL GROUP BY ALL
