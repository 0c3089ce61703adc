-- uses: feed_records, penalty_fines, person_user_map
WITH saved AS (
    SELECT user_id, moment::DATE AS on_day,
        coalesce(fields ->> 'plate_number', concat(fields ->> 'car_number', fields ->> 'car_string')) AS plate
    FROM feed_records
    WHERE feed = 'saved_car' AND moment < '2025-08-01'
), looked_up AS (
    SELECT moment::DATE AS on_day, fields ->> 'plate_number' AS plate, fields ->> 'owner_regnum' AS owner_ssn
    FROM feed_records
    WHERE feed = 'car_info'
), cars AS (
    SELECT user_id, plate, bool_or(lower(owner_ssn) = lower(ssn)) AS is_registered
    FROM saved JOIN looked_up USING (plate, on_day) JOIN wallet_users USING (user_id)
    GROUP BY ALL
), spent AS (
    SELECT record_id, user_id, plate_number AS plate, amount FROM penalty_fines WHERE paid_day < '2025-08-01'
    UNION ALL
    SELECT DISTINCT record_id, user_id, fields ->> 'plate_number', amount
    FROM feed_records JOIN merchants USING (merchant_id)
    WHERE feed = 'parking' AND moment < '2025-08-01' AND (fields ->> 'pay') = 'True' AND status = 'working'
)
SELECT register_based_id, 202507 AS base_month, (bool_or(is_owned) IS TRUE)::INT AS is_own_car
FROM (
    SELECT register_based_id, plate, bool_or(is_registered) OR sum(amount) > 50000 AS is_owned
    FROM cars LEFT JOIN spent USING (user_id, plate) JOIN person_user_map USING (user_id)
    GROUP BY ALL
)
GROUP BY register_based_id
