-- uses: person_positions, lease_limit_match, person_user_map
SELECT register_based_id, 202507 AS base_month,
    sum(balance) FILTER (product = 'LEASE') AS lease_balance,
    sum(balance) FILTER (product = 'CREDIT') AS credit_balance,
    sum(balance) FILTER (product = 'BNPL') AS bnpl_balance,
    sum(balance) AS total_balance
FROM (
    SELECT register_based_id, product, year_month, balance FROM person_positions
    UNION ALL
    SELECT register_based_id, 'LEASE', strftime(decided_at, '%Y%m')::INT, loan_amt
    FROM lease_limit_match JOIN person_user_map USING (user_id)
)
WHERE year_month BETWEEN 202407 AND 202506
GROUP BY register_based_id
