SELECT 'features_' || base_month AS snapshot_name, base_month,
    count(*) AS row_count,
    count(*) FILTER (is_inactive_w_12m = 1) AS inactive_rows,
    count(*) FILTER (age IS NULL) AS null_age_rows,
    sum(model_od)::BIGINT AS model_od_sum
FROM feature_history
GROUP BY ALL
