SELECT DISTINCT a.user_id, l.loan_id, l.principal_amt,
    i.invoice_id, i.invoice_type, i.invoice_amt, i.due_date::DATE AS due_day,
    r.payment_type, r.principal_paid_amt AS paid_amt, r.created_date::DATE AS paid_day
FROM loans l
JOIN user_accounts a ON a.account_id = l.account_id AND a.product = 'BNPL'
LEFT JOIN invoices i
    ON i.loan_id = CASE WHEN l.status NOT IN ('CANCELLED', 'PENDING') THEN l.loan_id END
    AND i.invoice_type <> 'EXTENSION_FEE'
LEFT JOIN repayments r
    ON r.invoice_id = i.invoice_id
    AND r.payment_type <> 'REFUND' AND (r.payment_type <> 'PAYMENT' OR r.principal_paid_amt > 0)
