-- uses: service_use_union, person_user_map
SELECT register_based_id, 202507 AS base_month,
    count(DISTINCT category) FILTER (month(use_day) = 6) AS merchant_group_count_w_1m,
    count(DISTINCT (month(use_day), service_name))
        FILTER (lower(merchant_group) = 'telecom' AND service_name IS NOT NULL AND month(use_day) >= 4)
        AS data_payment_count_sum_w3m,
    count(DISTINCT (month(use_day), service_name))
        FILTER (lower(merchant_group) = 'transport' AND service_name IS NOT NULL) AS transport_count_sum_w6m
FROM service_use_union JOIN merchants USING (merchant_id) JOIN person_user_map USING (user_id)
GROUP BY register_based_id
