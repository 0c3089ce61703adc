SELECT column_name,
    CASE
        WHEN column_name IN ('loan_od_inv_amt_w_1y', 'loan_usage_amt_w_1y', 'latest_util_pct', 'avg_balance_w_1m',
            'sum_trans_amt_w_1m', 'sum_gaming_amt_w_6m', 'morning_usage_per_w_6m')
            THEN CASE WHEN greatest(-min(number), max(number)) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END
        WHEN count(number) = 0 THEN CASE WHEN column_name = 'user_id' THEN 'bigint' ELSE 'int' END
        WHEN min(number) > -128 AND max(number) < 127 THEN 'tinyint'
        WHEN min(number) > -32768 AND max(number) < 32767 THEN 'smallint'
        WHEN min(number) > -2147483648 AND max(number) < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS narrow_type,
    min(number) AS min_value, max(number) AS max_value, count(number) AS value_count
FROM (
    SELECT column_name, if(isnan(given), NULL, given) AS number
    -- The added row of nulls makes every column appear even if the table is empty.
    FROM (FROM feature_history UNION ALL BY NAME SELECT NULL AS user_id)
    UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(* EXCLUDE last_kyctype_true)))
)
GROUP BY column_name
