-- uses: feed_records
WITH bills AS (
    SELECT DISTINCT record_id, user_id, fields ->> 'plate_number' AS plate_number,
        CASE WHEN regexp_matches(fields ->> 'paid_date', '^\d{4}-\d\d-\d\d')
            THEN try_strptime((fields ->> 'paid_date')[:10], '%Y-%m-%d')::DATE END AS paid_day,
        (fields ->> 'inv_data').replace('True', 'true').replace('False', 'false').replace('None', 'null')
            .replace('''', '"') AS listed
    FROM feed_records
    WHERE feed = 'penalty' AND moment >= '2024-06-01'
), lists AS (
    SELECT *, CASE WHEN json_valid(listed) THEN json_extract(listed, '$[*]') END AS fines FROM bills
)
SELECT record_id, fine_no::INT AS fine_no, user_id, plate_number, paid_day,
    round(TRY_CAST(fine ->> 'amount' AS DECIMAL(30, 10)), 2) AS amount
FROM (SELECT *, unnest(fines) AS fine, generate_subscripts(fines, 1) AS fine_no FROM lists)
WHERE paid_day IS NOT NULL AND json_type(fine, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(fine ->> 'amount' AS DOUBLE) > 0
