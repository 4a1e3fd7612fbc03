-- One row per account with its sorted distinct devices and total gross.
WITH acc AS (SELECT DISTINCT game_code, id FROM activity_log WHERE id IS NOT NULL)
SELECT acc.game_code, acc.id,
  COALESCE((SELECT list_sort(list(DISTINCT did)) FROM activity_log a WHERE a.game_code = acc.game_code AND a.id = acc.id
            AND a.did IS NOT NULL AND trim(a.did) <> ''), []) AS devices,
  (SELECT COUNT(DISTINCT did) FROM activity_log a WHERE a.game_code = acc.game_code AND a.id = acc.id
            AND a.did IS NOT NULL AND trim(a.did) <> '') AS device_count,
  COALESCE((SELECT SUM(gross_amt) FROM payment_log p WHERE p.game_code = acc.game_code AND p.id = acc.id), 0) AS revenue
FROM acc
