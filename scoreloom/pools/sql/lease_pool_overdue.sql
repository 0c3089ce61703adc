-- uses: lease_overdue_by_month
SELECT * FROM lease_overdue_by_month WHERE base_month = 202507
