-- uses: person_positions
SELECT register_based_id, 202507 AS base_month,
    max(ratio) FILTER (year_month >= 202504) AS max_util_pct_w_3m,
    max(ratio) AS max_util_pct_w_2y,
    arg_max(ratio, year_month) AS latest_util_pct,
    min(ratio) FILTER (year_month >= 202501) AS min_util_pct_w_6m
FROM (
    SELECT register_based_id, year_month,
        (100 * sum(balance))::HUGEINT AS owed, (100 * sum(credit_limit))::HUGEINT AS cap,
        CASE WHEN cap > 0 THEN sign(owed) * ((200 * abs(owed) + cap) // (2 * cap)) / 100 ELSE 0 END AS ratio
    FROM person_positions
    GROUP BY register_based_id, year_month
)
GROUP BY register_based_id
