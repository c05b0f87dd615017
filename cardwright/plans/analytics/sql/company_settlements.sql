WITH RECURSIVE months AS (
    SELECT company_id, date_trunc('month', paid_at)::DATE AS pay_month,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS sales,
           coalesce(-sum(amount) FILTER (amount < 0), 0) AS refunds,
           row_number() OVER (PARTITION BY company_id ORDER BY pay_month) AS month_no
    FROM payments
    WHERE declined = 0 AND company_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY company_id, pay_month
), balances (company_id, month_no, balance) AS (
    SELECT company_id, month_no, sales - refunds FROM months WHERE month_no = 1
    UNION ALL
    SELECT m.company_id, m.month_no, least(balance, 0) + sales - refunds
    FROM balances b JOIN months m ON m.company_id = b.company_id AND m.month_no = b.month_no + 1
)
SELECT company_id, pay_month, sales::DOUBLE AS sales, refunds::DOUBLE AS refunds,
       greatest(balance, 0)::DOUBLE AS payout, greatest(-balance, 0)::DOUBLE AS debt_carried
FROM months JOIN balances USING (company_id, month_no)
