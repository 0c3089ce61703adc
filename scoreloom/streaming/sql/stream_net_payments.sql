-- uses: net_payments
SELECT merchant_id, strftime(transaction_date, '%Y%m')::INT AS year_month, count(*) AS payment_count,
    sum(p.net_amount) AS net_amount, count(*) FILTER (p.net_amount < amount) AS reduced_count
FROM net_payments p
GROUP BY ALL
