-- uses: loan_uses
SELECT register_based_id, 202507 AS base_month, product,
    count(*) AS usage_cnt_w_2y,
    sum(principal_amt) AS usage_amt_w_2y,
    sum(principal_amt) FILTER (use_day >= '2024-07-01') AS usage_amt_w_1y,
    sum(principal_amt) FILTER (use_day >= '2025-04-01') AS usage_amt_w_3m,
    (DATE '2025-07-01' - max(use_day))::INT AS days_since_last_usage
FROM loan_uses
GROUP BY register_based_id, product
