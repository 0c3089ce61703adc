-- uses: repayment_by_product
SELECT * EXCLUDE (product, instant_inv_amt_w_2y, instant_inv_cnt_w_6m) FROM repayment_by_product WHERE product = 'BNPL'
