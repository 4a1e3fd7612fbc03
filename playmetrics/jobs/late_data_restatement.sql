-- Days changed by rows that were loaded after the day: KPIs from the rows loaded by its end, and from all rows.
WITH a AS (SELECT *, CAST(log_date AS DATE) AS day FROM activity_log),
p AS (SELECT *, CAST(log_date AS DATE) AS day FROM payment_log),
h AS (SELECT game_code, id, CAST(log_date AS DATE) AS day FROM account_history WHERE kind = 'login' AND id IS NOT NULL),
days AS (SELECT game_code, day FROM a UNION SELECT game_code, day FROM p UNION SELECT game_code, day FROM h),
usable AS (  -- every account day as it was known when day d was published
  SELECT d.game_code, d.day AS d, a.id, a.day FROM days d JOIN a ON a.game_code = d.game_code AND a.ds <= d.day AND a.id IS NOT NULL
  UNION ALL SELECT d.game_code, d.day, h.id, h.day FROM days d JOIN h ON h.game_code = d.game_code),
reg_then AS (SELECT game_code, d AS day, COUNT(*) AS n
             FROM (SELECT game_code, d, id, MIN(day) AS first FROM usable GROUP BY ALL) u WHERE first = d GROUP BY ALL),
reg_now AS (SELECT game_code, first AS day, COUNT(*) AS n
            FROM (SELECT game_code, id, MIN(day) AS first
                  FROM (SELECT game_code, id, day FROM a WHERE id IS NOT NULL UNION ALL SELECT * FROM h) u GROUP BY ALL) v
            GROUP BY ALL),
act AS (SELECT game_code, day, COUNT(*) FILTER (ds > day) AS late, COUNT(DISTINCT id) FILTER (ds <= day) AS then_n,
               COUNT(DISTINCT id) AS now_n FROM a GROUP BY ALL),
pay AS (SELECT game_code, day, COUNT(*) FILTER (ds > day) AS late, COUNT(DISTINCT id) FILTER (ds <= day) AS then_n,
               COUNT(DISTINCT id) AS now_n, SUM(gross_amt) FILTER (ds <= day) AS then_gross, SUM(gross_amt) AS now_gross
        FROM p GROUP BY ALL)
SELECT game_code, day, COALESCE(act.late, 0) + COALESCE(pay.late, 0) AS late_rows,
       COALESCE(act.then_n, 0) AS active_published, COALESCE(act.now_n, 0) AS active_restated,
       COALESCE(reg_then.n, 0) AS registered_published, COALESCE(reg_now.n, 0) AS registered_restated,
       COALESCE(pay.then_n, 0) AS payers_published, COALESCE(pay.now_n, 0) AS payers_restated,
       COALESCE(pay.then_gross, 0) AS gross_published, COALESCE(pay.now_gross, 0) AS gross_restated
FROM days LEFT JOIN act USING (game_code, day) LEFT JOIN pay USING (game_code, day)
     LEFT JOIN reg_then USING (game_code, day) LEFT JOIN reg_now USING (game_code, day)
WHERE COALESCE(act.late, 0) + COALESCE(pay.late, 0) > 0 OR COALESCE(reg_then.n, 0) <> COALESCE(reg_now.n, 0)
