SELECT DISTINCT coalesce(r.register_based_id, u.user_id) AS register_based_id, u.user_id
FROM wallet_users u
LEFT JOIN person_registry r ON lower(r.ssn) = lower(u.ssn)
