-- The tagged persons under the name of the stored history, so that scoring statements placed after this one
-- score them instead. Each person stands where a user would.
-- uses: inactive_tag_build
SELECT DISTINCT * EXCLUDE (register_based_id) REPLACE (register_based_id AS user_id) FROM inactive_tag_build
