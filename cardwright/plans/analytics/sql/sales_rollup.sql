SELECT grain, if(grain != 'all', c.country, NULL) AS country,
       if(grain IN ('month', 'year'), year(paid_at), NULL)::INTEGER AS pay_year,
       if(grain = 'month', month(paid_at), NULL)::INTEGER AS pay_month,
       count(*) AS payment_count, count(*) FILTER (declined != 0) AS declined_count,
       coalesce(sum(amount) FILTER (declined = 0), 0)::DOUBLE AS accepted_total, count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest(['month', 'year', 'country', 'all']) AS grain FROM payments) p
JOIN companies c ON c.id = p.company_id
WHERE paid_at IS NOT NULL
GROUP BY 1, 2, 3, 4
