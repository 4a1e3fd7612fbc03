-- Payments loaded on 2026-03-02 with renamed columns.
SELECT game_code, id AS user_id, trans_id AS transaction_id, log_date AS event_time, net_amt AS amount
FROM payment_log WHERE ds = DATE '2026-03-02'
