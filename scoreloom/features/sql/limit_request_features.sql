-- uses: person_user_map
SELECT register_based_id, 202507 AS base_month,
    count(DISTINCT (product, created_date::DATE)) AS req_cnt_w_2y,
    count(DISTINCT (product, created_date::DATE)) FILTER (created_date >= '2024-07-01') AS req_cnt_w_1y
FROM account_log JOIN user_accounts USING (account_id) JOIN person_user_map USING (user_id)
WHERE kind = 'REQUEST' AND product IN ('BNPL', 'CREDIT', 'LEASE')
    AND created_date::DATE BETWEEN '2023-07-01' AND '2025-06-30'
GROUP BY register_based_id
