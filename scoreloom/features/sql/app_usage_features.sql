-- uses: feed_records, person_user_map
SELECT register_based_id, 202507 AS base_month,
    coalesce(stddev(n_night), 0) AS night_usage_count_std_w_6m,
    max(n_morning) FILTER (month_no = 6) AS morning_usage_count_sum_w_1m,
    ((20000 * sum(n_morning) + sum(n)) // (2 * sum(n))) / 10000 AS morning_usage_per_w_6m,
    count(*) FILTER (n_night > 0) AS night_usage_month_w_6m,
    sum(n)::BIGINT AS mp_usage_count_sum_w_6m,
    coalesce(stddev(n), 0) AS mp_usage_count_std_w_6m
FROM (
    SELECT register_based_id, month(moment) AS month_no,
        count(DISTINCT record_id) AS n,
        count(DISTINCT record_id) FILTER (hour(moment) < 6) AS n_night,
        count(DISTINCT record_id) FILTER (hour(moment) BETWEEN 6 AND 11) AS n_morning
    FROM feed_records JOIN person_user_map USING (user_id)
    WHERE feed = 'usage' AND moment::DATE BETWEEN '2025-01-03' AND '2025-06-30'
    GROUP BY ALL
)
GROUP BY register_based_id
