SELECT DISTINCT a.user_id, d.created_date AS decided_at, d.credit_limit AS total_limit, l.principal_amt AS loan_amt
FROM account_log d
JOIN user_accounts a ON a.account_id = d.account_id AND a.product = 'LEASE'
JOIN user_accounts b ON b.user_id = a.user_id AND b.product = 'LEASE'
JOIN loans l ON l.account_id = b.account_id
WHERE d.kind = 'REQUEST' AND d.credit_limit > 0 AND l.status <> 'PENDING'
    AND l.created_date BETWEEN d.created_date AND d.created_date + INTERVAL 24 HOUR
