-- uses: bnpl_overdue_by_month
SELECT * FROM bnpl_overdue_by_month WHERE base_month = 202507
