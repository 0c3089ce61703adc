SELECT account_id, max(created_date) AS last_change, count(*) AS change_count,
    last(l.status ORDER BY created_date, log_id) FILTER (l.status IS NOT NULL) AS status,
    last(l.credit_limit ORDER BY created_date, log_id) FILTER (l.credit_limit IS NOT NULL) AS credit_limit,
    last(l.balance ORDER BY created_date, log_id) FILTER (l.balance IS NOT NULL) AS balance
FROM account_log l
WHERE kind = 'CHANGE' AND created_date IS NOT NULL
GROUP BY account_id
