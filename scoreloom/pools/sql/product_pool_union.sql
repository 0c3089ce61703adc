-- uses: product_pools_by_month
SELECT * FROM product_pools_by_month WHERE base_month = 202507
