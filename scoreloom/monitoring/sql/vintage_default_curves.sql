WITH lent AS (
    SELECT loan_id, principal_amt, date_trunc('month', created_date) AS cohort,
        (
            SELECT min(due_date::DATE + 91) FROM invoices i
            WHERE i.loan_id = l.loan_id AND invoice_type <> 'EXTENSION_FEE'
                AND (fully_paid_date::DATE < due_date::DATE + 91) IS NOT TRUE
        ) AS default_day
    FROM loans l JOIN user_accounts USING (account_id)
    WHERE product = 'BNPL' AND created_date < '2025-07-01' AND status NOT IN ('CANCELLED', 'PENDING')
)
SELECT strftime(cohort, '%Y%m')::INT AS cohort_month, mob,
    count(*) AS loan_count,
    count(*) FILTER (default_day <= last_day(cohort + to_months(mob))) AS default_count,
    coalesce(sum(principal_amt) FILTER (default_day <= last_day(cohort + to_months(mob))), 0) AS default_amt,
    default_count / loan_count AS default_rate
FROM (SELECT *, unnest(generate_series(0, date_diff('month', cohort, DATE '2025-06-01')))::INT AS mob FROM lent)
GROUP BY cohort, mob
