-- uses: feature_set_build, balance_12m
SELECT f.*,
    ((loan_usage_amt_w_1y <> 0 OR loan_od_inv_amt_w_1y <> 0 OR total_balance <> 0) IS NOT TRUE)::INT
        AS is_inactive_w_12m
FROM feature_set_build f LEFT JOIN balance_12m b ON b.register_based_id = f.register_based_id
