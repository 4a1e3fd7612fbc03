-- First paying day per account in the span, with the first payment of that day (greatest os, then earliest time), or the
-- day's first historical charge where no payment is stored.
WITH old AS (SELECT game_code, id, log_date, amount FROM account_history WHERE kind = 'charge' AND id IS NOT NULL),
paid AS (SELECT game_code, id, log_date FROM payment_log WHERE id IS NOT NULL UNION ALL SELECT game_code, id, log_date FROM old),
fp AS (SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS charge_date FROM paid GROUP BY ALL),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.game_code, p.id ORDER BY p.os DESC NULLS LAST, p.log_date) AS rn
  FROM payment_log p JOIN fp ON fp.game_code = p.game_code AND fp.id = p.id AND CAST(p.log_date AS DATE) = fp.charge_date),
ranked_old AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.game_code, o.id ORDER BY o.log_date, o.amount DESC NULLS LAST) AS rn FROM old o)
SELECT fp.game_code, fp.id, fp.charge_date, COALESCE(r.log_date, o.log_date) AS log_date, r.os, r.pay_channel,
       CASE WHEN r.id IS NULL THEN o.amount ELSE r.gross_amt END AS gross_amt, r.net_amt
FROM fp LEFT JOIN ranked r ON r.game_code = fp.game_code AND r.id = fp.id AND r.rn = 1
        LEFT JOIN ranked_old o ON o.game_code = fp.game_code AND o.id = fp.id AND o.rn = 1
WHERE fp.charge_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
