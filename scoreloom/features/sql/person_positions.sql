-- Each person's monthly positions on all pay-later accounts and on their most recently changed credit line.
-- uses: bnpl_monthly_fill, credit_line_monthly, person_user_map
SELECT register_based_id, 'BNPL' AS product, year_month, credit_limit, balance
FROM bnpl_monthly_fill JOIN person_user_map USING (user_id)
WHERE year_month BETWEEN 202307 AND 202506
UNION ALL
SELECT register_based_id, 'CREDIT', year_month, credit_limit, balance
FROM credit_line_monthly JOIN person_user_map USING (user_id)
QUALIFY account_id = first(account_id) OVER (PARTITION BY register_based_id ORDER BY year_month DESC, account_id DESC)
