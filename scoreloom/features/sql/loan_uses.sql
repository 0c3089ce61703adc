-- The loans of the last two years that count as a use of their product, per person.
-- uses: person_user_map
SELECT register_based_id, product, principal_amt,
    CASE WHEN product = 'BNPL' THEN transaction_date ELSE created_date END::DATE AS use_day
FROM loans
JOIN user_accounts USING (account_id)
JOIN person_user_map USING (user_id)
LEFT JOIN (SELECT DISTINCT transaction_id, transaction_date FROM wallet_txns) USING (transaction_id)
WHERE use_day BETWEEN '2023-07-01' AND '2025-06-30'
    AND CASE product
        WHEN 'CREDIT' THEN loan_type = 'PURCHASE' AND status = 'SUCCESS'
        WHEN 'LEASE' THEN status NOT IN ('PENDING', 'CANCELLED')
        WHEN 'BNPL' THEN status <> 'CANCELLED'
    END
