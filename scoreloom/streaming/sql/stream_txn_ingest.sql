SELECT transaction_date::DATE AS txn_day, count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
    sum(coalesce(amount, 0)) AS amount_sum,
    count(*) FILTER (loaded_at > transaction_date + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM wallet_txns)
GROUP BY ALL
