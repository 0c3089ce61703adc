-- uses: feed_records, person_user_map
SELECT register_based_id, 202507 AS base_month,
    max(fields ->> 'kyctype')
        FILTER ((fields ->> 'isvisibletoadmin') = 'True' AND (fields ->> 'adminaction') = 'ADMIN_APPROVED')
        AS last_kyctype_true
FROM feed_records JOIN person_user_map USING (user_id)
WHERE feed = 'kyc' AND moment < '2025-07-01'
GROUP BY register_based_id
