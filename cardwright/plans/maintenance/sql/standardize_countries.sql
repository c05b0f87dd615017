WITH spellings AS (
    SELECT country, first_value(country) OVER (
               PARTITION BY lower(strip_accents(trim(country, ' '))) ORDER BY count(*) DESC, country) AS standard
    FROM companies
    WHERE trim(country, ' ') != ''
    GROUP BY country
)
SELECT id, company_name, phone, coalesce(standard, c.country) AS country, website,
       coalesce(standard != c.country, false) AS changed
FROM companies c LEFT JOIN spellings s ON s.country = c.country
