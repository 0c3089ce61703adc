-- uses: bnpl_open_balance
WITH observed AS (
    SELECT *, date_trunc('month', change_day) AS month_start
    FROM bnpl_open_balance
    QUALIFY change_day = max(change_day) OVER (PARTITION BY account_id, month_start)
), series AS (
    SELECT account_id, user_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM observed
    GROUP BY account_id, user_id
)
SELECT s.account_id, strftime(s.month_start, '%Y%m')::INT AS year_month, s.user_id,
    arg_max(o.credit_limit, o.month_start) FILTER (o.credit_limit IS NOT NULL) AS credit_limit,
    arg_max(o.balance, o.month_start) FILTER (o.balance IS NOT NULL) AS balance,
    max(o.month_start) < s.month_start AS is_filled
FROM series s
JOIN observed o ON o.account_id = s.account_id AND o.month_start <= s.month_start
GROUP BY s.account_id, s.month_start, s.user_id
