WITH changes AS (
    SELECT account_id, created_date::DATE AS change_day, user_id, credit_limit
    FROM account_log JOIN user_accounts USING (account_id)
    WHERE kind = 'CHANGE' AND plan_code = 'DEFAULT' AND product = 'BNPL'
        AND user_id IS NOT NULL AND created_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, change_day ORDER BY created_date DESC, log_id DESC) = 1
), lent AS (
    SELECT user_id, loan_id, principal_amt, created_date::DATE AS opened,
        (SELECT max(fully_paid_date)::DATE FROM invoices i
            WHERE i.loan_id = l.loan_id AND l.status = 'CLOSED') AS closed
    FROM loans l JOIN user_accounts USING (account_id)
    WHERE product = 'BNPL'
)
SELECT c.*,
    count(loan_id) AS open_loans,
    coalesce(sum(DISTINCT principal_amt), 0) AS balance,
    coalesce(sum(principal_amt), 0) AS full_balance
FROM changes c
LEFT JOIN lent l ON l.user_id = c.user_id AND opened <= change_day AND coalesce(closed, 'infinity') > change_day
GROUP BY ALL
