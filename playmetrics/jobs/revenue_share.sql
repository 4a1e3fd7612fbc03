-- Gross, transactions and percent share per gateway and channel within day and country, plus All.
WITH p AS (
  SELECT game_code, CAST(log_date AS DATE) AS day,
         CASE WHEN channel IS NULL OR strpos(channel, '_') = 0 THEN '' ELSE split_part(channel, '_', 2) END AS country,
         CASE WHEN pay_channel IN ('appstore', 'playstore') THEN 'store' ELSE COALESCE(pay_channel, '') END AS gateway,
         COALESCE(channel, '') AS channel, gross_amt, trans_id FROM payment_log),
u AS (SELECT game_code, day, country, gateway, channel, SUM(gross_amt) AS gross, COUNT(DISTINCT trans_id) AS transactions
      FROM p GROUP BY ALL
      UNION ALL SELECT game_code, day, 'All', gateway, channel, SUM(gross_amt), COUNT(DISTINCT trans_id) FROM p GROUP BY ALL)
SELECT *, CASE WHEN SUM(gross) OVER (PARTITION BY game_code, day, country) = 0 THEN NULL
               ELSE round(100 * gross / SUM(gross) OVER (PARTITION BY game_code, day, country), 2) END AS pct
FROM u
