-- uses: lease_invoice_days
WITH candidates AS (
    SELECT i.invoice_id, i.invoice_amt, a.product, a.user_id, i.due_date::DATE AS due_day,
        i.fully_paid_date::DATE AS paid_day, NULL::DATE AS loan_day
    FROM invoices i JOIN user_accounts a USING (account_id)
    WHERE a.product = 'CREDIT' AND i.invoice_type = 'MONTHLY'
    UNION ALL
    SELECT i.invoice_id, i.invoice_amt, a.product, a.user_id, if(a.product = 'LEASE', d.due_day, i.due_date::DATE),
        if(a.product = 'LEASE', d.paid_day, i.fully_paid_date::DATE), l.created_date::DATE
    FROM invoices i
    JOIN lease_invoice_days d ON d.invoice_id = i.invoice_id
    JOIN loans l ON l.loan_id = i.loan_id
    JOIN user_accounts a ON a.account_id = l.account_id
    WHERE l.status NOT IN ('CANCELLED', 'PENDING')
        AND (a.product = 'LEASE' AND i.invoice_type = 'SCHEDULED'
            OR a.product = 'BNPL' AND i.invoice_type <> 'EXTENSION_FEE')
)
SELECT * FROM candidates
WHERE invoice_amt > 0 AND due_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY product <> 'CREDIT') = 1
