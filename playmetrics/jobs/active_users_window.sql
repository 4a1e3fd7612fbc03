-- Distinct active accounts per game, report day and timing, by brute force over every window.
WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
tim AS (SELECT * FROM (VALUES ('a1'), ('a7'), ('a30'), ('ac7'), ('ac30')) t(timing)),
games AS (SELECT DISTINCT game_code FROM activity_log),
win AS (
  SELECT g.game_code, d.report_date, t.timing,
         CASE t.timing WHEN 'a1' THEN d.report_date WHEN 'a7' THEN d.report_date - 6 WHEN 'a30' THEN d.report_date - 29
              WHEN 'ac7' THEN CAST(date_trunc('week', d.report_date) AS DATE)
              ELSE CAST(date_trunc('month', d.report_date) AS DATE) END AS ws
  FROM games g, days d, tim t)
SELECT w.game_code, w.report_date, w.timing, COUNT(DISTINCT a.id) AS active
FROM win w LEFT JOIN activity_log a
  ON a.game_code = w.game_code AND CAST(a.log_date AS DATE) BETWEEN w.ws AND w.report_date
GROUP BY w.game_code, w.report_date, w.timing
