SELECT declined,
       sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5) // 10) / 1000000
           AS average
FROM payments
GROUP BY ALL
