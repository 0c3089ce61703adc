-- uses: bnpl_pool_by_month
SELECT * FROM bnpl_pool_by_month WHERE base_month = 202507
