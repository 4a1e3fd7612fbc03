-- Activity rows loaded in the week ending 2026-02-15.
SELECT game_code, log_date, ds, id, sid, action, os FROM activity_log
WHERE ds BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'
