SELECT base_month, feature,
    count(*) AS row_count,
    count(*) - count(number) AS null_count,
    count(*) FILTER (number = 0) AS zero_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    CASE WHEN count(number) = 1 THEN 0 ELSE stddev(number) END AS std_value
FROM (
    SELECT base_month, feature, if(isnan(given), NULL, given) AS number
    FROM feature_history UNPIVOT INCLUDE NULLS (given FOR feature IN (
        COLUMNS(* EXCLUDE (user_id, base_month, mob, model_od, is_inactive_w_12m, last_kyctype_true, went_bad))
    ))
)
GROUP BY ALL
