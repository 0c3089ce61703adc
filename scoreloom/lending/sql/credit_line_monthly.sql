SELECT account_id, year_month, user_id, max(credit_limit) AS credit_limit, coalesce(max(balance), 0) AS balance
FROM (
    SELECT *, strftime(created_date, '%Y%m')::INT AS year_month
    FROM account_log JOIN user_accounts USING (account_id)
    WHERE kind = 'CHANGE' AND product = 'CREDIT' AND created_date::DATE BETWEEN '2023-07-01' AND '2025-06-30'
    QUALIFY created_date = max(created_date) OVER (PARTITION BY account_id, year_month)
)
GROUP BY ALL
