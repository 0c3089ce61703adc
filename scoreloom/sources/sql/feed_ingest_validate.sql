-- uses: feed_records
SELECT feed, outcome, count(*) AS row_count, min(moment) AS first_time, max(moment) AS last_time
FROM (
    SELECT feed, moment,
        CASE
            WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'copy'
            WHEN feed NOT IN ('usage', 'device', 'kyc', 'command', 'order', 'call', 'game', 'parking', 'penalty',
                'saved_car', 'car_info') THEN 'unknown_feed'
            WHEN moment IS NULL THEN 'bad_time'
            WHEN fields IS NULL THEN 'bad_doc'
            WHEN user_id IS NULL AND feed NOT IN ('game', 'car_info') THEN 'no_user'
            WHEN feed IN ('order', 'call', 'parking', 'game') AND amount IS NULL THEN 'bad_amount'
            ELSE 'ok'
        END AS outcome
    FROM feed_records
)
GROUP BY ALL
