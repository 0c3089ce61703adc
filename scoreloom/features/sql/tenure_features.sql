-- uses: contract_dates, person_user_map
SELECT register_based_id, 202507 AS base_month,
    CASE WHEN min(created_on)::DATE <= '2025-07-01' THEN DATE '2025-07-01' - min(created_on)::DATE END::INT
        AS dynamic_app_tenure,
    CASE WHEN min(contract_date) <= '2025-07-01' THEN DATE '2025-07-01' - min(contract_date) - 1 END::INT
        AS dynamic_sign_tenure
FROM person_user_map JOIN wallet_users USING (user_id) JOIN contract_dates USING (user_id)
GROUP BY register_based_id
