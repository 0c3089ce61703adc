-- uses: feed_records, person_user_map
WITH changes AS (
    SELECT user_id, record_id, moment::DATE AS change_day, fields ->> 'old_state' AS old_state
    FROM feed_records
    WHERE feed = 'command' AND moment IS NOT NULL AND (fields ->> 'a_type') = 'CHANGEPHONENUMBER'
        AND old_state IS NOT NULL AND (fields ->> 'new_state') IS NOT NULL
)
SELECT register_based_id, 202507 AS base_month, user_id,
    CASE WHEN change_day < '2025-07-01' THEN old_state ELSE u.device_no END AS device_no
FROM person_user_map JOIN wallet_users u USING (user_id) LEFT JOIN changes USING (user_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY register_based_id
    ORDER BY (created_on < '2025-08-01') IS TRUE DESC, created_on DESC NULLS LAST,
        change_day < '2025-07-01' DESC NULLS LAST, change_day DESC, user_id DESC, record_id DESC
)
