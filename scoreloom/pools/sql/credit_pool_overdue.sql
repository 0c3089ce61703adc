-- uses: credit_overdue_by_month
SELECT * FROM credit_overdue_by_month WHERE base_month = 202507
