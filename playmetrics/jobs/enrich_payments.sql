-- Payments with os, device and did filled from one same-day activity row (greatest os) of the account or role.
WITH p AS (SELECT *, CAST(log_date AS DATE) AS day, row_number() OVER () AS pk FROM payment_log),
c AS (
  SELECT p.pk, a.os, a.device, a.did,
         row_number() OVER (PARTITION BY p.pk ORDER BY a.os DESC NULLS LAST, a.device DESC NULLS LAST, a.did DESC NULLS LAST) AS rn
  FROM p JOIN activity_log a ON a.game_code = p.game_code AND CAST(a.log_date AS DATE) = p.day AND a.id = p.id
   AND (p.rid IS NULL OR a.rid = p.rid))
SELECT p.game_code, p.log_date, p.trans_id, p.id, p.rid, COALESCE(p.os, c.os) AS os,
       COALESCE(p.device, c.device) AS device, COALESCE(p.did, c.did) AS did, p.gross_amt, p.net_amt
FROM p LEFT JOIN c ON c.pk = p.pk AND c.rn = 1
