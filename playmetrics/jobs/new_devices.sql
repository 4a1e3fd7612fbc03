-- First day per device in the span.
WITH rows AS (
  SELECT game_code, did, log_date FROM activity_log WHERE did IS NOT NULL AND trim(did) <> ''
  UNION ALL SELECT game_code, did, log_date FROM account_history
  WHERE kind = 'login' AND did IS NOT NULL AND trim(did) <> '')
SELECT game_code, did, MIN(CAST(log_date AS DATE)) AS reg_date FROM rows GROUP BY ALL
HAVING MIN(CAST(log_date AS DATE)) BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
