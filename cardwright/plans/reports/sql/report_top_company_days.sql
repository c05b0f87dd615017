SELECT company_name, paid_at::DATE AS date, sum(amount)::DOUBLE AS total_sales
FROM payments p JOIN companies c ON c.id = p.company_id
WHERE declined = 0
GROUP BY company_name, date
HAVING total_sales IS NOT NULL AND date IS NOT NULL
ORDER BY total_sales DESC, company_name NULLS FIRST, date
LIMIT 5
