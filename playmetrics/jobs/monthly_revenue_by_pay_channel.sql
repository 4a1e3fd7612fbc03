-- Monthly gross, net, payers and rows per payment channel.
SELECT game_code, CAST(date_trunc('month', log_date) AS DATE) AS month, pay_channel, SUM(gross_amt) AS gross,
       SUM(net_amt) AS net, COUNT(DISTINCT id) AS payers, COUNT(*) AS rows
FROM payment_log GROUP BY ALL
