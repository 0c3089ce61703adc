-- uses: pool_calendar
WITH lines AS (
    SELECT account_id, user_id FROM user_accounts WHERE product = 'CREDIT'
), on_books AS (
    SELECT DISTINCT user_id, as_of, base_month
    FROM account_log JOIN lines USING (account_id) JOIN pool_calendar ON p_date = strftime(as_of, '%Y%m%d')
    WHERE kind = 'SNAPSHOT'
), drawn AS (
    SELECT user_id, min(created_date)::DATE AS first_draw
    FROM account_log JOIN lines USING (account_id)
    WHERE kind = 'CHANGE' AND created_by_action IN ('add_loan', 'issued_loan')
    GROUP BY ALL
), late AS (
    SELECT user_id, base_month,
        CASE WHEN fully_paid_date <= as_of THEN fully_paid_date ELSE as_of::TIMESTAMP END AS aged_until,
        greatest(round(date_diff('microsecond', due_date, aged_until) / 86400e6), 0)::INT AS days_late
    FROM invoices JOIN lines USING (account_id)
    JOIN pool_calendar ON due_date::DATE BETWEEN as_of - INTERVAL 6 MONTH AND as_of
    WHERE invoice_type = 'MONTHLY'
)
SELECT user_id, base_month, date_diff('month', first_draw, as_of)::INT AS mob, max(days_late) AS model_od
FROM on_books JOIN drawn USING (user_id) LEFT JOIN late USING (user_id, base_month)
GROUP BY ALL
