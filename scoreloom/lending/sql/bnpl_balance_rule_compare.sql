-- uses: bnpl_open_balance
WITH closing AS (
    SELECT account_id, strftime(change_day, '%Y%m')::INT AS year_month, user_id, change_day, balance
    FROM bnpl_open_balance
    QUALIFY change_day = max(change_day) OVER (PARTITION BY account_id, year_month)
), repaid AS (
    SELECT a.user_id, l.loan_id, l.principal_amt, l.created_date::DATE AS opened, max(r.created_date)::DATE AS closed
    FROM loans l
    JOIN user_accounts a ON a.account_id = l.account_id AND a.product = 'BNPL'
    JOIN invoices i ON i.loan_id = l.loan_id
    JOIN repayments r ON r.invoice_id = i.invoice_id AND r.payment_type = 'PAYMENT'
    WHERE l.status <> 'CANCELLED'
    GROUP BY ALL
)
SELECT account_id, year_month, c.user_id, balance, coalesce(sum(DISTINCT principal_amt), 0) AS former_balance
FROM closing c
LEFT JOIN repaid r ON r.user_id = c.user_id AND opened <= change_day AND coalesce(closed, 'infinity') > change_day
GROUP BY ALL
