SELECT user_id, base_month, band AS mob_group, routed AS model_group, coalesce(routed, 'mob0') AS card_group,
    coalesce(age, 0) AS age,
    least(greatest(coalesce(dynamic_app_tenure, 0) / days_possible, 0), 1) AS dynamic_app_tenure,
    least(greatest(coalesce(dynamic_sign_tenure, 0) / days_possible, 0), 1) AS dynamic_sign_tenure,
    coalesce(is_number_valued, 0) AS is_number_valued,
    coalesce(is_own_car, 0) AS is_own_car,
    coalesce(req_cnt_w_1y, 0) AS req_cnt_w_1y,
    coalesce(distinct_transaction_months_w_6m, 0) AS distinct_transaction_months_w_6m,
    coalesce(merchant_group_count_w_1m, 0) AS merchant_group_count_w_1m,
    loan_max_od_w_2y,
    days_since_last_loan_usage,
    if(NOT isnan(loan_od_inv_amt_w_1y), loan_od_inv_amt_w_1y, NULL)::DOUBLE AS loan_od_inv_amt_w_1y,
    if(NOT isnan(loan_usage_amt_w_1y), loan_usage_amt_w_1y, NULL)::DOUBLE AS loan_usage_amt_w_1y,
    if(NOT isnan(latest_util_pct), latest_util_pct, 0)::DOUBLE AS latest_util_pct,
    if(NOT isnan(avg_balance_w_1m), avg_balance_w_1m, 0)::DOUBLE AS avg_balance_w_1m,
    if(NOT isnan(sum_trans_amt_w_1m), sum_trans_amt_w_1m, 0)::DOUBLE AS sum_trans_amt_w_1m,
    if(NOT isnan(sum_gaming_amt_w_6m), sum_gaming_amt_w_6m, 0)::DOUBLE AS sum_gaming_amt_w_6m,
    if(NOT isnan(morning_usage_per_w_6m), morning_usage_per_w_6m, 0)::DOUBLE AS morning_usage_per_w_6m,
    last_kyctype_true
FROM (
    SELECT *, greatest(30 * ((base_month // 100 - 2022) * 12 + base_month % 100 - 1), 1) AS days_possible,
        CASE WHEN mob = 0 THEN '0' WHEN mob <= 6 THEN '1-6' WHEN mob <= 12 THEN '7-12' ELSE '12+' END AS band,
        CASE
            WHEN model_od >= 90 AND is_inactive_w_12m = 0 THEN 'od'
            WHEN model_od < 90 AND is_inactive_w_12m = 0 AND band <> '0' THEN 'mob' || band
            WHEN model_od < 90 AND is_inactive_w_12m = 1 AND band = '0' THEN 'mob0'
            WHEN model_od < 90 AND is_inactive_w_12m = 1 AND band = '12+' THEN 'inactive'
        END AS routed
    FROM feature_history
)
