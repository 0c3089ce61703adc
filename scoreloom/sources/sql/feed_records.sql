-- Every row of the app feed with its time, its doc if that is a complete object, and its text amount.
SELECT *, CASE WHEN regexp_full_match(stated, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN stated::DECIMAL(18, 2) END AS amount
FROM (
    SELECT record_id, feed, user_id, merchant_id, transaction_id,
        CASE WHEN regexp_matches(createdat, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND createdat >= '0001'
            THEN try_strptime(replace(createdat[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS moment,
        CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc::JSON END END AS fields,
        CASE WHEN feed = 'game' THEN (fields ->> 'total_price') ELSE (fields ->> 'amount') END AS stated
    FROM app_feed
)
