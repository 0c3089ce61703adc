-- uses: pool_calendar
WITH changes AS (
    SELECT * FROM account_log JOIN user_accounts USING (account_id) WHERE kind = 'CHANGE' AND product = 'BNPL'
), current_rows AS (
    SELECT * FROM changes JOIN pool_calendar ON created_date::DATE <= as_of
    WHERE plan_code = 'DEFAULT'
    QUALIFY row_number() OVER (PARTITION BY account_id, base_month ORDER BY created_date DESC, log_id DESC) = 1
), first_loans AS (
    SELECT user_id, min(created_date)::DATE AS first_loan FROM changes WHERE created_by_action = 'loan' GROUP BY ALL
)
SELECT user_id, base_month, sum(credit_limit) AS total_bnpl_limit, min(status) AS status,
    date_diff('month', first_loan, as_of)::INT AS mob
FROM current_rows JOIN first_loans USING (user_id)
WHERE first_loan <= last_day(as_of)
GROUP BY ALL
