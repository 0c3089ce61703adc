-- uses: feed_records
SELECT user_id, strftime(moment, '%Y%m')::INT AS year_month,
    count(DISTINCT record_id) FILTER (hour(moment) // 6 = 0) AS night_count,
    count(DISTINCT record_id) FILTER (hour(moment) // 6 = 1) AS morning_count,
    count(DISTINCT record_id) FILTER (hour(moment) // 6 = 2) AS afternoon_count,
    count(DISTINCT record_id) FILTER (hour(moment) // 6 = 3) AS evening_count
FROM feed_records
WHERE feed = 'usage' AND user_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
