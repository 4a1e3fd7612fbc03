-- New-user retention at several lags side by side per registration day.
WITH reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
ud AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS day FROM activity_log WHERE id IS NOT NULL),
c AS (SELECT game_code, reg_date, COUNT(*) AS cohort FROM reg WHERE reg_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' GROUP BY ALL)
SELECT c.game_code, c.reg_date AS cohort_date, c.cohort,
  CASE WHEN c.reg_date + 7 <= DATE '2026-04-30' THEN (SELECT COUNT(*) FROM reg r JOIN ud ON ud.game_code = r.game_code AND ud.id = r.id AND ud.day = r.reg_date + 7 WHERE r.game_code = c.game_code AND r.reg_date = c.reg_date) END AS ret_7,
  CASE WHEN c.reg_date + 14 <= DATE '2026-04-30' THEN (SELECT COUNT(*) FROM reg r JOIN ud ON ud.game_code = r.game_code AND ud.id = r.id AND ud.day = r.reg_date + 14 WHERE r.game_code = c.game_code AND r.reg_date = c.reg_date) END AS ret_14,
  CASE WHEN c.reg_date + 30 <= DATE '2026-04-30' THEN (SELECT COUNT(*) FROM reg r JOIN ud ON ud.game_code = r.game_code AND ud.id = r.id AND ud.day = r.reg_date + 30 WHERE r.game_code = c.game_code AND r.reg_date = c.reg_date) END AS ret_30,
  CASE WHEN c.reg_date + 60 <= DATE '2026-04-30' THEN (SELECT COUNT(*) FROM reg r JOIN ud ON ud.game_code = r.game_code AND ud.id = r.id AND ud.day = r.reg_date + 60 WHERE r.game_code = c.game_code AND r.reg_date = c.reg_date) END AS ret_60,
  CASE WHEN c.reg_date + 90 <= DATE '2026-04-30' THEN (SELECT COUNT(*) FROM reg r JOIN ud ON ud.game_code = r.game_code AND ud.id = r.id AND ud.day = r.reg_date + 90 WHERE r.game_code = c.game_code AND r.reg_date = c.reg_date) END AS ret_90
FROM c
