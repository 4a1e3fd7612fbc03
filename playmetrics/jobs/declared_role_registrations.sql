-- Registration on the day of the earliest role creation.
WITH roles AS (SELECT game_code, id, rid, MIN(log_date) AS created FROM activity_log
               WHERE id IS NOT NULL AND rid IS NOT NULL GROUP BY ALL)
SELECT game_code, id, CAST(MIN(created) AS DATE) AS reg_date, arg_min(rid, (created, rid)) AS first_rid,
       COUNT(*) AS role_count
FROM roles GROUP BY ALL
