-- The mean is taken in integers; adding 0.0005005 rounds it to 6 decimals and then to 3.
SELECT company_name, company_id,
       sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5005) // 10000) / 1000
           AS average_sale
FROM payments p JOIN companies c ON c.id = p.company_id
GROUP BY ALL
ORDER BY average_sale DESC NULLS LAST, company_id
LIMIT 1
