-- uses: target_pool_build, person_user_map, credit_line_monthly, net_payments
SELECT register_based_id, user_id, 202507 AS base_month,
    (SELECT count(*) FROM user_accounts a WHERE a.user_id = m.user_id AND product = 'CREDIT') AS credit_account_count,
    (SELECT count(*) FROM credit_line_monthly c WHERE c.user_id = m.user_id) AS credit_month_count,
    (SELECT coalesce(sum(balance), 0) FROM credit_line_monthly c WHERE c.user_id = m.user_id) AS credit_balance_sum,
    (SELECT count(*) FROM net_payments p WHERE p.user_id = m.user_id) AS payment_count,
    (SELECT coalesce(sum(net_amount), 0) FROM net_payments p WHERE p.user_id = m.user_id) AS net_amount_sum
FROM person_user_map m
WHERE register_based_id IN (SELECT register_based_id FROM target_pool_build)
