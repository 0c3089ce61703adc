-- uses: feed_records, person_user_map
WITH user_months AS (
    SELECT user_id, month(moment) AS month_no, count(DISTINCT fields ->> 'model') AS models
    FROM feed_records
    WHERE feed = 'device' AND moment::DATE BETWEEN '2025-01-03' AND '2025-06-30'
    GROUP BY ALL
)
SELECT register_based_id, 202507 AS base_month,
    ((200 * sum(models) + count(*)) // (2 * count(*))) / 100 AS avg_device_model_cnt_w_6m
FROM (
    SELECT register_based_id, month_no, max(models) AS models
    FROM user_months NATURAL JOIN person_user_map
    GROUP BY ALL
)
GROUP BY register_based_id
