-- uses: net_debits
SELECT * FROM net_debits
WHERE user_id IS NOT NULL
    AND (transaction_type LIKE '%P2M%' OR transaction_type LIKE '%SUB%')
    AND transaction_type NOT IN ('SUBCHARGE', 'SUB2MAIN', 'SUB2SUB')
