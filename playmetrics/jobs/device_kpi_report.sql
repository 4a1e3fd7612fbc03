-- KPIs counted by device id instead of account, with a row for every game, day and KPI.
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 DAY)),
w AS (SELECT d, 1 AS o, d AS lo FROM days UNION ALL SELECT d, 7, d - 6 FROM days UNION ALL SELECT d, 30, d - 29 FROM days
      UNION ALL SELECT d, 17, CAST(date_trunc('week', d) AS DATE) FROM days
      UNION ALL SELECT d, 31, CAST(date_trunc('month', d) AS DATE) FROM days),
a AS (SELECT DISTINCT game_code, did, CAST(log_date AS DATE) AS day FROM activity_log WHERE trim(did) <> ''),
p AS (SELECT game_code, CASE WHEN trim(did) <> '' THEN did END AS did, CAST(log_date AS DATE) AS day, net_amt, gross_amt FROM payment_log),
h AS (SELECT game_code, did, kind, CAST(log_date AS DATE) AS day FROM account_history WHERE trim(did) <> ''),
fs AS (SELECT game_code, did, MIN(day) AS day FROM (SELECT * FROM a UNION ALL SELECT game_code, did, day FROM h WHERE kind = 'login') u GROUP BY ALL),
fp AS (SELECT game_code, did, MIN(day) AS day FROM (SELECT game_code, did, day FROM p WHERE did IS NOT NULL
       UNION ALL SELECT game_code, did, day FROM h WHERE kind = 'charge') u GROUP BY ALL),
facts AS (
  SELECT 10000 AS k, w.d, w.o, game_code, did, NULL::DOUBLE AS net, NULL::DOUBLE AS gross FROM w JOIN a ON day BETWEEN lo AND d
  UNION ALL SELECT 11000, w.d, w.o, game_code, did, NULL, NULL FROM w JOIN fs ON day BETWEEN lo AND d
  UNION ALL SELECT 15000, w.d, w.o, game_code, did, net_amt, gross_amt FROM w JOIN p ON day BETWEEN lo AND d
  UNION ALL SELECT 19000, w.d, w.o, fp.game_code, fp.did, net_amt, gross_amt FROM w JOIN fp ON fp.day BETWEEN lo AND d
            LEFT JOIN p ON p.game_code = fp.game_code AND p.did = fp.did AND p.day BETWEEN lo AND d
  UNION ALL SELECT 25000, w.d, w.o, p.game_code, p.did, net_amt, gross_amt FROM w JOIN fs ON fs.day BETWEEN lo AND d
            JOIN p ON p.game_code = fs.game_code AND p.did = fs.did AND p.day BETWEEN lo AND d
  UNION ALL SELECT 61000, d, 1, game_code, did, NULL, NULL FROM days JOIN fs ON day <= d),
sums AS (SELECT k, game_code, d, o, COUNT(DISTINCT did) AS users, SUM(net) AS net, SUM(gross) AS gross FROM facts GROUP BY ALL),
values_of AS (SELECT game_code, d, k + o AS kpi_id, CAST(users AS DOUBLE) AS value FROM sums
  UNION ALL SELECT game_code, d, o + CASE k WHEN 15000 THEN 16000 WHEN 19000 THEN 20000 ELSE 26000 END, net FROM sums WHERE k IN (15000, 19000, 25000)
  UNION ALL SELECT game_code, d, o + CASE k WHEN 15000 THEN 52000 WHEN 19000 THEN 53000 ELSE 54000 END, gross FROM sums WHERE k IN (15000, 19000, 25000)),
every AS (SELECT DISTINCT g.game_code, w.d, k.k + w.o AS kpi_id
          FROM (SELECT game_code FROM activity_log UNION SELECT game_code FROM payment_log) g, w,
               (SELECT unnest([10000, 11000, 15000, 16000, 52000, 19000, 20000, 53000, 25000, 26000, 54000, 61000]) AS k) k
          WHERE k.k <> 61000 OR w.o = 1)
SELECT e.game_code, e.d AS report_date, e.kpi_id, COALESCE(v.value, 0) AS value
FROM every e LEFT JOIN values_of v ON v.game_code = e.game_code AND v.d = e.d AND v.kpi_id = e.kpi_id
