-- uses: target_pool_build, loan_ageing_totals, transaction_features, service_features, car_ownership_features
-- uses: loan_usage_totals, gaming_features, limit_utilisation_features, wallet_balance_features, app_usage_features
-- uses: device_features, parking_features, limit_request_features, number_value_features, kyc_features
-- uses: tenure_features, age_features
SELECT *
FROM (SELECT register_based_id, user_id, base_month, mob_group, mob, model_od FROM target_pool_build)
NATURAL LEFT JOIN loan_ageing_totals
NATURAL LEFT JOIN transaction_features
NATURAL LEFT JOIN service_features
NATURAL LEFT JOIN car_ownership_features
NATURAL LEFT JOIN loan_usage_totals
NATURAL LEFT JOIN gaming_features
NATURAL LEFT JOIN limit_utilisation_features
NATURAL LEFT JOIN wallet_balance_features
NATURAL LEFT JOIN app_usage_features
NATURAL LEFT JOIN device_features
NATURAL LEFT JOIN parking_features
NATURAL LEFT JOIN limit_request_features
NATURAL JOIN (
    SELECT register_based_id, coalesce(max(is_number_valued), 0) AS is_number_valued
    FROM target_pool_build LEFT JOIN number_value_features USING (register_based_id)
    GROUP BY ALL
)
NATURAL LEFT JOIN kyc_features
NATURAL LEFT JOIN tenure_features
NATURAL LEFT JOIN age_features
