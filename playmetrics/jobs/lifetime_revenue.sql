-- Gross per registered account within each day horizon after registration.
WITH reg AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS reg_date FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL GROUP BY game_code, id
  HAVING MIN(CAST(log_date AS DATE)) BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'),
j AS (SELECT r.game_code, r.id, r.reg_date, p.gross_amt, CAST(p.log_date AS DATE) - r.reg_date AS age
      FROM reg r LEFT JOIN payment_log p ON p.game_code = r.game_code AND p.id = r.id)
SELECT game_code, id, reg_date,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 1), 0) AS rev1,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 2), 0) AS rev2,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 3), 0) AS rev3,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 4), 0) AS rev4,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 5), 0) AS rev5,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 6), 0) AS rev6,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 7), 0) AS rev7,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 14), 0) AS rev14,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 28), 0) AS rev28,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 30), 0) AS rev30,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 42), 0) AS rev42,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0 AND age < 60), 0) AS rev60,
  COALESCE(SUM(gross_amt) FILTER (WHERE age >= 0), 0) AS rev_total
FROM j GROUP BY game_code, id, reg_date
