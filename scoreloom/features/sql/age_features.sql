-- uses: person_user_map
SELECT register_based_id, 202507 AS base_month,
    floor((20250701 - strftime(min(born), '%Y%m%d')::INT) / 10000)::INT AS age
FROM (
    SELECT user_id,
        CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND dob NOT LIKE '%0000%'
            THEN try_strptime(dob, ['%Y-%m-%d', '%d/%m/%Y']) END AS born
    FROM wallet_users
    WHERE dob IS NOT NULL
)
JOIN person_user_map USING (user_id)
GROUP BY register_based_id
