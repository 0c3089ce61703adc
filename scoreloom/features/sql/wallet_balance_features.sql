-- uses: person_user_map
WITH user_months AS (
    SELECT user_id, p_date[5:6]::INT AS month_no, avg(balance) AS mean, min(balance) AS low, max(balance) AS high
    FROM account_log JOIN user_accounts USING (account_id)
    WHERE kind = 'SNAPSHOT' AND product = 'WALLET' AND regexp_full_match(p_date, '\d{8}')
        AND try_strptime(p_date, '%Y%m%d') BETWEEN '2025-01-03' AND '2025-06-30'
    GROUP BY ALL
), months AS (
    SELECT register_based_id, month_no, sum(mean) AS mean, sum(low) AS low, sum(high) AS high
    FROM user_months JOIN person_user_map USING (user_id)
    GROUP BY ALL
)
SELECT register_based_id, 202507 AS base_month,
    max(mean) AS max_balance_w_6m,
    avg(low) AS avg_min_balance_w_6m,
    max(high) FILTER (month_no >= 4) AS max_max_balance_w_3m,
    sum(mean) FILTER (month_no = 6) AS avg_balance_w_1m
FROM months
GROUP BY register_based_id
