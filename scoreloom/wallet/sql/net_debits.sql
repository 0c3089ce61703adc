-- Debits to outside merchants in the look-back, of any type and user, of which something is left.
WITH recent AS (
    SELECT DISTINCT * FROM wallet_txns WHERE transaction_date BETWEEN '2025-01-03' AND '2025-07-03'
)
SELECT *, amount - coalesce(ref_amount, 0) - coalesce(disp_amount, 0) AS net_amount
FROM (
    SELECT transaction_id, user_id, merchant_id, transaction_type, transaction_date, amount,
        (SELECT sum(d.amount) FROM recent d WHERE d.original_id = p.transaction_id AND d.transaction_type = 'REFUND')
            AS ref_amount,
        (SELECT max(d.amount) FROM recent d WHERE d.original_id = p.transaction_id AND d.transaction_type = 'DISPUTE')
            AS disp_amount
    FROM recent p
    WHERE a_type = 'DEBIT' AND merchant_id IS NOT NULL
        AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE lower(merchant_group) = 'internal')
)
WHERE net_amount > 0
