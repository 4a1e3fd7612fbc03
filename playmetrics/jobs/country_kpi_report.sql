-- KPIs per country: every account counts under its latest country within the window.
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY)),
w AS (SELECT d, 1 AS o, d AS lo FROM days UNION ALL SELECT d, 7, d - 6 FROM days
      UNION ALL SELECT d, 31, CAST(date_trunc('month', d) AS DATE) FROM days),
a AS (SELECT game_code, id, log_date, CAST(log_date AS DATE) AS day,
             CASE WHEN trim(split_part(channel, '_', 2)) <> '' THEN split_part(channel, '_', 2) END AS country
      FROM activity_log WHERE id IS NOT NULL),
p AS (SELECT game_code, id, CAST(log_date AS DATE) AS day, net_amt, gross_amt FROM payment_log),
h AS (SELECT game_code, id, kind, CAST(log_date AS DATE) AS day FROM account_history WHERE id IS NOT NULL),
ad AS (SELECT DISTINCT game_code, id, day FROM a),
pd AS (SELECT DISTINCT game_code, id, day FROM p WHERE id IS NOT NULL),
fs AS (SELECT game_code, id, MIN(day) AS day FROM (SELECT game_code, id, day FROM ad UNION ALL
       SELECT game_code, id, day FROM h WHERE kind = 'login') u GROUP BY ALL),
fp AS (SELECT game_code, id, MIN(day) AS day FROM (SELECT game_code, id, day FROM pd UNION ALL
       SELECT game_code, id, day FROM h WHERE kind = 'charge') u GROUP BY ALL),
label AS (SELECT d, o, game_code, id, country FROM (
            SELECT w.d, w.o, a.game_code, a.id, a.country, row_number() OVER (
                     PARTITION BY w.d, w.o, a.game_code, a.id ORDER BY a.log_date DESC, a.country) AS rn
            FROM w JOIN a ON a.day BETWEEN w.lo AND w.d AND a.country IS NOT NULL) r WHERE rn = 1),
facts AS (
  SELECT DISTINCT 10000 AS users_id, w.d, w.o, game_code, id, NULL::DOUBLE AS net, NULL::DOUBLE AS gross FROM w JOIN ad ON day BETWEEN lo AND d
  UNION ALL SELECT 11000, w.d, w.o, game_code, id, NULL, NULL FROM w JOIN fs ON day BETWEEN lo AND d
  UNION ALL SELECT 15000, w.d, w.o, game_code, id, net_amt, gross_amt FROM w JOIN p ON day BETWEEN lo AND d
  UNION ALL SELECT 19000, w.d, w.o, fp.game_code, fp.id, net_amt, gross_amt FROM w JOIN fp ON fp.day BETWEEN lo AND d
            LEFT JOIN p ON p.game_code = fp.game_code AND p.id = fp.id AND p.day BETWEEN lo AND d
  UNION ALL SELECT 25000, w.d, w.o, p.game_code, p.id, net_amt, gross_amt FROM w JOIN fs ON fs.day BETWEEN lo AND d
            JOIN p ON p.game_code = fs.game_code AND p.id = fs.id AND p.day BETWEEN lo AND d),
sums AS (SELECT f.users_id, f.game_code, f.d, f.o, COALESCE(l.country, 'other') AS country, COUNT(DISTINCT f.id) AS users,
                COALESCE(SUM(net), 0) AS net, COALESCE(SUM(gross), 0) AS gross
         FROM facts f LEFT JOIN label l ON l.d = f.d AND l.o = f.o AND l.game_code = f.game_code AND l.id = f.id GROUP BY ALL),
cohorts AS (SELECT 28000 AS k, * FROM fs UNION ALL SELECT 29000, * FROM ad UNION ALL SELECT 32000, * FROM fp),
rates AS (SELECT c.k, c.game_code, w.d, w.o, COALESCE(l.country, 'other') AS country,
                 100.0 * COUNT(*) FILTER (CASE WHEN c.k = 32000 THEN pd.id ELSE ad.id END IS NOT NULL
                                          AND COALESCE(l.country, 'other') = COALESCE(n.country, 'other')) / COUNT(*) AS rate
          FROM w JOIN cohorts c ON w.o IN (1, 7) AND c.day = w.d - w.o
          LEFT JOIN label l ON l.o = 1 AND l.d = c.day AND l.game_code = c.game_code AND l.id = c.id
          LEFT JOIN label n ON n.o = w.o AND n.d = w.d AND n.game_code = c.game_code AND n.id = c.id
          LEFT JOIN ad ON ad.game_code = c.game_code AND ad.id = c.id AND ad.day = w.d
          LEFT JOIN pd ON pd.game_code = c.game_code AND pd.id = c.id AND pd.day = w.d GROUP BY ALL)
SELECT game_code, d AS report_date, country, users_id + o AS kpi_id, CAST(users AS DOUBLE) AS value FROM sums
UNION ALL SELECT game_code, d, country, o + CASE users_id WHEN 15000 THEN 16000 WHEN 19000 THEN 20000 ELSE 26000 END, net
          FROM sums WHERE users_id > 11000
UNION ALL SELECT game_code, d, country, o + CASE users_id WHEN 15000 THEN 52000 WHEN 19000 THEN 53000 ELSE 54000 END, gross
          FROM sums WHERE users_id > 11000
UNION ALL SELECT game_code, d, country, k + o, rate FROM rates
