-- uses: bnpl_overdue_by_month, credit_overdue_by_month, lease_overdue_by_month, pool_calendar
SELECT DISTINCT p.*, r.register_based_id
FROM (
    SELECT user_id, base_month, 'bnpl' AS product, mob, model_od FROM bnpl_overdue_by_month WHERE base_month >= 202412
    UNION ALL SELECT user_id, base_month, 'credit', mob, model_od FROM credit_overdue_by_month
    UNION ALL SELECT user_id, base_month, 'lease', mob, model_od FROM lease_overdue_by_month
    UNION ALL SELECT user_id, base_month, 'other', 0, 0
    FROM wallet_users JOIN pool_calendar ON customer_type = 'REGISTERED' AND current_state = 'ACTIVE'
) p
LEFT JOIN wallet_users u ON u.user_id = p.user_id
LEFT JOIN person_registry r ON lower(r.ssn) = lower(u.ssn)
