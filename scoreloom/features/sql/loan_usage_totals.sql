-- uses: product_usage_features
SELECT register_based_id, base_month,
    sum(usage_cnt_w_2y)::BIGINT AS loan_usage_cnt_w_2y,
    sum(usage_amt_w_2y) AS loan_usage_amt_w_2y,
    sum(usage_amt_w_1y) AS loan_usage_amt_w_1y,
    sum(usage_amt_w_3m) AS loan_usage_amt_w_3m,
    min(days_since_last_usage) AS days_since_last_loan_usage
FROM product_usage_features
GROUP BY ALL
