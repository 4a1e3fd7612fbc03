-- Roles active in March 2026 with their summed gross revenue and last known level.
WITH roles AS (SELECT DISTINCT game_code, rid FROM activity_log WHERE rid IS NOT NULL
               AND CAST(log_date AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31')
SELECT r.game_code, r.rid,
       COALESCE((SELECT SUM(p.gross_amt) FROM payment_log p WHERE p.game_code = r.game_code AND p.rid = r.rid), 0) AS revenue,
       (SELECT arg_max(a.level, (a.log_date, a.level)) FROM activity_log a
        WHERE a.game_code = r.game_code AND a.rid = r.rid AND a.level IS NOT NULL) AS last_level
FROM roles r
