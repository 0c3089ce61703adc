WITH periods AS (
    SELECT *, CASE WHEN as_of = last_day(as_of) THEN last_day(as_of - to_months(months_back))
        ELSE (as_of - to_months(months_back))::DATE END AS start_day
    FROM (
        SELECT as_of, unnest([1, 3, 6]) AS months_back
        FROM unnest(['2025-04-30', '2025-05-30', '2025-06-30', '2025-07-03']::DATE[]) AS days(as_of)
    )
)
SELECT user_id, as_of, months_back, start_day,
    count(*) AS payment_count,
    sum(coalesce(amount, 0)) AS amount_sum,
    count(DISTINCT transaction_date::DATE) AS active_days
FROM (SELECT DISTINCT * FROM wallet_txns WHERE user_id IS NOT NULL AND transaction_type LIKE '%P2M%')
JOIN periods ON transaction_date BETWEEN start_day AND as_of
GROUP BY ALL
