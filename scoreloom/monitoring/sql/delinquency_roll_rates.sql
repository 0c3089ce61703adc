WITH month_ends AS (
    SELECT last_day(start) AS month_end
    FROM generate_series(DATE '2024-06-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(start)
), standing AS (
    SELECT account_id, month_end,
        max(month_end - due_date::DATE)
            FILTER (due_date::DATE < month_end
                AND (fully_paid_date IS NULL OR fully_paid_date::DATE > month_end)) AS late,
        CASE
            WHEN late IS NULL THEN 'current' WHEN late <= 15 THEN '1-15' WHEN late <= 30 THEN '16-30'
            WHEN late <= 60 THEN '31-60' WHEN late <= 90 THEN '61-90' WHEN late <= 180 THEN '91-180' ELSE '181+'
        END AS bucket
    FROM invoices JOIN user_accounts USING (account_id) JOIN month_ends ON due_date::DATE <= month_end
    WHERE product = 'CREDIT' AND invoice_type = 'MONTHLY' AND invoice_amt > 0
    GROUP BY account_id, month_end
)
SELECT strftime(later.month_end, '%Y%m')::INT AS year_month, earlier.bucket AS from_bucket, later.bucket AS to_bucket,
    count(*) AS account_count,
    count(*) / sum(count(*)) OVER (PARTITION BY later.month_end, earlier.bucket) AS roll_rate
FROM standing earlier
JOIN standing later ON later.account_id = earlier.account_id AND later.month_end = last_day(earlier.month_end + 1)
GROUP BY later.month_end, earlier.bucket, later.bucket
