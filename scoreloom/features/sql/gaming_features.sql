-- uses: net_payments, feed_records, person_user_map
WITH purchases AS (
    SELECT user_id, transaction_date::DATE AS bought_on, net_amount AS worth
    FROM net_payments JOIN merchants USING (merchant_id)
    WHERE transaction_type LIKE '%P2M%' AND lower(merchant_group) = 'gaming'
    UNION ALL
    SELECT u.user_id, moment::DATE, amount
    FROM (SELECT DISTINCT * FROM feed_records WHERE feed = 'game')
    JOIN wallet_users u ON u.device_no = (fields ->> 'phone_no')[4:11]
    WHERE (fields ->> 'item_name') = 'GAME' AND (fields ->> 'status_code') = 'SUCCESS'
        AND current_state = 'ACTIVE' AND given_name NOT ILIKE '%test%' AND given_name NOT ILIKE '%stress%'
)
SELECT register_based_id, 202507 AS base_month, sum(worth) AS sum_gaming_amt_w_6m
FROM (SELECT user_id, bought_on, nullif(sum(worth), 0) AS worth FROM purchases GROUP BY ALL)
JOIN person_user_map USING (user_id)
WHERE bought_on BETWEEN '2025-01-03' AND '2025-06-30'
GROUP BY register_based_id
