-- First day per account in the span, with the first activity row of that day (greatest os, then earliest time).
WITH seen AS (
  SELECT game_code, id, log_date FROM activity_log WHERE id IS NOT NULL
  UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login' AND id IS NOT NULL),
fs AS (SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM seen GROUP BY ALL),
firstts AS (SELECT s.game_code, s.id, MIN(s.log_date) AS t FROM seen s JOIN fs USING (game_code, id)
            WHERE CAST(s.log_date AS DATE) = fs.reg_date GROUP BY ALL),
ranked AS (
  SELECT a.game_code, a.id, a.log_date, a.os, a.sid, a.channel, a.did,
         row_number() OVER (PARTITION BY a.game_code, a.id ORDER BY a.os DESC NULLS LAST, a.log_date) AS rn
  FROM activity_log a JOIN fs ON fs.game_code = a.game_code AND fs.id = a.id AND CAST(a.log_date AS DATE) = fs.reg_date)
SELECT fs.game_code, fs.id, fs.reg_date, COALESCE(r.log_date, f.t) AS log_date, r.os
FROM fs JOIN firstts f USING (game_code, id) LEFT JOIN ranked r ON r.game_code = fs.game_code AND r.id = fs.id AND r.rn = 1
WHERE fs.reg_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
