SELECT company_id, company_name,
       (row_number() OVER (PARTITION BY company_id ORDER BY sum(amount) DESC, paid_at::DATE))::INTEGER AS day_rank,
       paid_at::DATE AS date, sum(amount)::DOUBLE AS total_sales
FROM payments p JOIN companies c ON c.id = p.company_id
WHERE declined = 0 AND amount IS NOT NULL AND paid_at IS NOT NULL
GROUP BY company_id, company_name, paid_at::DATE
QUALIFY day_rank <= 5
