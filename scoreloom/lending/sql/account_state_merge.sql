SELECT account_id, log_id, created_date, status, credit_limit, balance,
    CASE
        WHEN created_date < '2025-06-01' THEN 'kept'
        WHEN min(created_date) OVER (PARTITION BY account_id) < '2025-06-01' THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM account_log
WHERE kind = 'CHANGE' AND created_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_date DESC, log_id DESC) = 1
