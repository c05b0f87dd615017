SELECT DISTINCT p.seq_no AS payment_seq_no, r.seq_no AS request_seq_no, id, amount::DOUBLE AS amount,
       (epoch_us(r.received_at) - epoch_us(p.received_at)) / 1e6 AS delay_seconds
FROM payment_feed p JOIN removal_requests r ON r.row_id = p.id
WHERE target_table = 'payments' AND r.received_at BETWEEN p.received_at AND p.received_at + INTERVAL 168 HOURS
