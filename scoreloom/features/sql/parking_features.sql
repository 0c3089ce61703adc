-- uses: feed_records, person_user_map
SELECT register_based_id, 202507 AS base_month, sum(amount) AS sum_parking_amt_w_6m
FROM (
    SELECT DISTINCT user_id, fields ->> 'plate_number', transaction_id, amount, fields ->> 'payment_type', merchant_id,
        moment::DATE
    FROM feed_records JOIN merchants USING (merchant_id)
    WHERE feed = 'parking' AND (fields ->> 'pay') = 'True' AND status = 'working'
        AND moment::DATE BETWEEN '2025-01-03' AND '2025-06-30'
)
JOIN person_user_map USING (user_id)
GROUP BY register_based_id
