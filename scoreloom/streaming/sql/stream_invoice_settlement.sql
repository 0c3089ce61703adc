SELECT invoice_id, count(*) AS payment_count, sum(principal_paid_amt) AS paid_amt,
    CASE WHEN invoice_amt IS NOT NULL THEN greatest(invoice_amt - paid_amt, 0) END AS open_amt,
    max(coalesce(created_date, CASE WHEN regexp_full_match(created_text, '\d\d-[A-Za-z]{3}-\d\d')
        THEN try_strptime(created_text[:7] || '20' || created_text[8:], '%d-%b-%Y') END))::DATE AS last_paid_day
FROM (SELECT DISTINCT * FROM repayments WHERE payment_type = 'PAYMENT' AND principal_paid_amt > 0)
JOIN invoices USING (invoice_id)
GROUP BY invoice_id, invoice_amt
