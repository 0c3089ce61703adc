-- uses: bnpl_aged_rows
SELECT user_id, loan_id, invoice_id, invoice_amt, due_day, payment_type, paid_amt, paid_day, od
FROM bnpl_aged_rows
WHERE base_month = 202507 AND due_day BETWEEN '2023-07-01' AND '2025-06-30'
