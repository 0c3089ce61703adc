-- uses: person_user_map, feed_records
WITH RECURSIVE held AS (
    SELECT user_id, 'person' AS kind, register_based_id::VARCHAR AS mark FROM person_user_map
    UNION SELECT user_id, 'ssn', lower(ssn) FROM wallet_users
    UNION SELECT user_id, 'phone', device_no FROM wallet_users
    UNION SELECT user_id, 'phone', fields ->> 'old_state'
    FROM feed_records JOIN wallet_users USING (user_id)
    WHERE feed = 'command' AND (fields ->> 'a_type') = 'CHANGEPHONENUMBER'
), linked AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM held a JOIN held b USING (kind, mark) WHERE mark <> ''
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM wallet_users
    UNION
    SELECT reached.user_id, linked.other FROM reached JOIN linked ON linked.one = reached.other
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY user_id
