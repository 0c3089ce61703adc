-- uses: net_debits, net_payments, feed_records
SELECT * FROM (
    SELECT 'wallet' AS source, transaction_id AS source_id, user_id, merchant_id,
        transaction_date::DATE AS use_day, net_amount AS amount
    FROM net_payments
    UNION
    SELECT 'postpay', record_id, r.user_id, t.merchant_id, transaction_date::DATE, net_amount
    FROM feed_records r JOIN net_debits t USING (transaction_id)
    WHERE feed = 'parking' AND (fields ->> 'payment_type') = 'post-pay' AND (fields ->> 'pay') = 'True'
        AND (fields ->> 'refund_amount') = 'None' AND moment BETWEEN '2025-01-03' AND '2025-07-03'
    UNION
    SELECT feed, record_id, user_id, merchant_id, moment::DATE, amount
    FROM feed_records
    WHERE feed = 'call'
        OR feed = 'order' AND lower(fields ->> 'status') = 'success' AND (fields ->> 'paymenttype') <> 'wallet'
)
WHERE user_id IS NOT NULL AND use_day BETWEEN '2025-01-03' AND '2025-06-30'
