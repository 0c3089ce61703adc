-- uses: repayment_by_product
SELECT * EXCLUDE (product) FROM repayment_by_product WHERE product = 'CREDIT'
