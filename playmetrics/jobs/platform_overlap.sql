-- Monthly payers on every platform of each combination and their whole monthly gross.
WITH p AS (SELECT game_code, CAST(date_trunc('month', log_date) AS DATE) AS month, id, gross_amt,
                  CASE WHEN lower(os) = 'android' THEN 'android' WHEN lower(os) IN ('ios', 'iphone', 'iphone os') THEN 'ios'
                       ELSE 'other' END AS pf
           FROM payment_log WHERE id IS NOT NULL),
u AS (SELECT game_code, month, id, bool_or(pf = 'android') AS a, bool_or(pf = 'ios') AS i, bool_or(pf = 'other') AS o,
             SUM(gross_amt) AS gross FROM p GROUP BY ALL),
c AS (SELECT * FROM (VALUES ('android', TRUE, FALSE, FALSE), ('ios', FALSE, TRUE, FALSE), ('other', FALSE, FALSE, TRUE),
                            ('android+ios', TRUE, TRUE, FALSE), ('android+other', TRUE, FALSE, TRUE),
                            ('ios+other', FALSE, TRUE, TRUE), ('android+ios+other', TRUE, TRUE, TRUE)) t(combo, na, ni, no))
SELECT u.game_code, u.month, c.combo, COUNT(*) AS users, SUM(u.gross) AS gross
FROM u JOIN c ON (NOT c.na OR u.a) AND (NOT c.ni OR u.i) AND (NOT c.no OR u.o)
GROUP BY ALL
