-- The mean is taken in integers; adding 0.0005005 rounds it to 6 decimals and then to 3.
SELECT user_id,
       sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5005) // 10000) / 1000
           AS average
FROM payments
GROUP BY ALL
