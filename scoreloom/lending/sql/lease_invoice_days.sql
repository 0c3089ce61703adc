-- Every invoice with the day of its due text and the latest day in the text of its repayments.
SELECT i.invoice_id, i.loan_id, i.invoice_type, i.invoice_amt,
    CASE WHEN regexp_full_match(i.due_text, '\d\d-[A-Za-z]{3}-\d\d')
        THEN try_strptime(i.due_text[:7] || '20' || i.due_text[8:], '%d-%b-%Y')::DATE END AS due_day,
    max(CASE WHEN regexp_full_match(r.created_text, '\d\d-[A-Za-z]{3}-\d\d')
        THEN try_strptime(r.created_text[:7] || '20' || r.created_text[8:], '%d-%b-%Y')::DATE END) AS paid_day
FROM invoices i
LEFT JOIN repayments r USING (invoice_id)
GROUP BY ALL
