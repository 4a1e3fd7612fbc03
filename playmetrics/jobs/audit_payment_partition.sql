-- Per loaded payment partition: rows, gross, off-day rows, transaction uniqueness and hours covered.
WITH t AS (SELECT game_code, ds, trans_id, COUNT(*) AS n FROM payment_log WHERE trans_id IS NOT NULL GROUP BY ALL)
SELECT p.game_code, p.ds, COUNT(*) AS rows, SUM(gross_amt) AS gross,
       COUNT(*) FILTER (WHERE CAST(log_date AS DATE) <> ds) AS off_day_rows,
       COUNT(*) FILTER (WHERE trans_id IS NULL) AS null_trans,
       COALESCE((SELECT COUNT(*) FROM t WHERE t.game_code = p.game_code AND t.ds = p.ds), 0) AS distinct_trans,
       COALESCE((SELECT COUNT(*) FROM t WHERE t.game_code = p.game_code AND t.ds = p.ds AND n > 1), 0) AS repeated_trans,
       COUNT(DISTINCT hour(log_date)) FILTER (WHERE CAST(log_date AS DATE) = ds) AS hours
FROM payment_log p GROUP BY ALL
