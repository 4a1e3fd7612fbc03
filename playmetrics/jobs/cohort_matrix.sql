-- Actives of each day, week or month by the period of their first-seen day.
WITH fs AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS f FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id),
ud AS (SELECT DISTINCT game_code, id, CAST(log_date AS DATE) AS day FROM activity_log WHERE id IS NOT NULL),
g AS (SELECT * FROM (VALUES ('a1'), ('ac7'), ('ac30')) t(timing)),
lab AS (
  SELECT ud.game_code, ud.id, g.timing,
         CASE g.timing WHEN 'a1' THEN ud.day WHEN 'ac7' THEN CAST(date_trunc('week', ud.day) AS DATE) + 6
              ELSE CAST(last_day(ud.day) AS DATE) END AS period_end,
         CASE g.timing WHEN 'a1' THEN fs.f WHEN 'ac7' THEN CAST(date_trunc('week', fs.f) AS DATE) + 6
              ELSE CAST(last_day(fs.f) AS DATE) END AS cohort_end
  FROM ud JOIN fs USING (game_code, id), g)
SELECT game_code, timing, period_end, cohort_end, COUNT(DISTINCT id) AS users
FROM lab GROUP BY ALL
