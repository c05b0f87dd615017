-- The mean is taken in integers; adding 0.0005005 rounds it to 6 decimals and then to 3.
SELECT company_name, phone AS phone_number, country,
       sign(sum(amount)) * (((abs(sum(amount)) * 10000000)::HUGEINT // nullif(count(amount), 0) + 5005) // 10000) / 1000
           AS average
FROM payments p JOIN companies c ON c.id = p.company_id
WHERE declined = 0
GROUP BY company_id, company_name, phone, country
