SELECT id, paid_at, paid_at::DATE AS date FROM payments
