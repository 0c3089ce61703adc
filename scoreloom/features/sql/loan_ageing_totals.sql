-- uses: repayment_by_product
SELECT register_based_id, base_month,
    sum(od_inv_amt_w_2y) AS loan_od_inv_amt_w_2y,
    sum(od_30_inv_amt_w_2y) AS loan_od_30_inv_amt_w_2y,
    sum(od_60_inv_amt_w_2y) AS loan_od_60_inv_amt_w_2y,
    sum(od_180_inv_amt_w_2y) AS loan_od_180_inv_amt_w_2y,
    greatest(max(max_od_w_2y), CASE WHEN count(max_od_w_2y) IN (1, 2) THEN 0 END) AS loan_max_od_w_2y,
    sum(sum_od_w_2y)::BIGINT AS loan_sum_od_w_2y,
    sum(od_inv_amt_w_1y) AS loan_od_inv_amt_w_1y,
    sum(od_30_inv_amt_w_1y) AS loan_od_30_inv_amt_w_1y,
    sum(od_inv_amt_w_6m) AS loan_od_inv_amt_w_6m,
    sum(od_15_inv_amt_w_6m) AS loan_od_15_inv_amt_w_6m,
    sum(od_30_inv_cnt_w_6m)::BIGINT AS loan_od_30_inv_cnt_w_6m,
    sum(od_30_inv_amt_w_6m) AS loan_od_30_inv_amt_w_6m,
    sum(od_90_inv_amt_w_6m) AS loan_od_90_inv_amt_w_6m,
    greatest(max(max_od_w_6m), CASE WHEN count(max_od_w_6m) IN (1, 2) THEN 0 END) AS loan_max_od_w_6m,
    sum(instant_inv_amt_w_2y) FILTER (product <> 'BNPL') AS loan_instant_inv_amt_w_2y,
    (sum(instant_inv_cnt_w_6m) FILTER (product <> 'BNPL'))::BIGINT AS loan_instant_inv_cnt_w_6m
FROM repayment_by_product
GROUP BY ALL
