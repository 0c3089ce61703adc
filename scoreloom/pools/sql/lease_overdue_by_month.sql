-- uses: pool_calendar, lease_invoice_days
WITH leases AS (
    SELECT account_id, ssn,
        min(CASE WHEN regexp_full_match(activated_date, '\d{8}') AND activated_date >= '0001'
            THEN try_strptime(activated_date, '%Y%m%d')::DATE END) OVER (PARTITION BY ssn) AS first_day
    FROM user_accounts
    WHERE product = 'LEASE'
), holders AS (
    SELECT DISTINCT ssn, as_of, base_month, date_diff('month', first_day, as_of)::INT AS mob
    FROM account_log JOIN leases USING (account_id) JOIN pool_calendar ON p_date = strftime(as_of, '%Y%m%d')
    WHERE kind = 'SNAPSHOT'
), billed AS (
    SELECT ssn, base_month,
        (max(CASE WHEN paid_day <= as_of THEN paid_day ELSE as_of END - due_day)
            FILTER (due_day <= as_of))::INT AS model_od
    FROM lease_invoice_days JOIN loans USING (loan_id) JOIN leases USING (account_id)
    JOIN pool_calendar ON due_day BETWEEN as_of - INTERVAL 6 MONTH AND as_of + INTERVAL 12 MONTH
    WHERE invoice_type = 'SCHEDULED'
    GROUP BY ALL
)
SELECT h.ssn, u.user_id, base_month, mob, model_od
FROM holders h
JOIN billed USING (ssn, base_month)
JOIN wallet_users u ON lower(u.ssn) = lower(h.ssn) AND u.created_on::DATE <= last_day(as_of)
