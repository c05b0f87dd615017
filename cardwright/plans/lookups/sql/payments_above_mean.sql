SELECT * REPLACE (amount::DOUBLE AS amount) FROM payments
WHERE amount::DECIMAL(38, 2) * 1000000 > (
    SELECT sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5) // 10)
    FROM payments
)
