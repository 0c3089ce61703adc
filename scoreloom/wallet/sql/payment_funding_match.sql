WITH recent AS (
    SELECT * FROM wallet_txns WHERE transaction_date BETWEEN '2025-01-03' AND '2025-07-03'
)
SELECT p.transaction_id, p.user_id, p.transaction_date, p.amount,
    min(CASE
        WHEN f.transaction_id IS NULL THEN 'Debit'
        WHEN f.transaction_type LIKE '%M2P%' THEN 'Credit'
        WHEN f.request_type LIKE '%CARD%' THEN 'Saved card'
        WHEN f.bank_name LIKE 'Orvane%' THEN 'Social pay'
        WHEN f.bank_name LIKE 'Kelmarn%' THEN 'QR pay'
    END) AS ptype
FROM recent p
LEFT JOIN (SELECT * FROM recent WHERE regexp_matches(transaction_type, 'BDPT|M2P')) f
    ON f.user_id = p.user_id AND f.amount = p.amount
    AND f.transaction_date < p.transaction_date AND f.transaction_date > p.transaction_date - INTERVAL 60 SECOND
WHERE p.transaction_type LIKE '%P2M%'
GROUP BY ALL
