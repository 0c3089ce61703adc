-- uses: monthly_score_run, bills
WITH bins AS (
    SELECT user_id, score_bin FROM monthly_score_run
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score NULLS LAST) = 1
), open_bills AS (
    SELECT *, DATE '2025-07-03' - due_day AS days FROM bills LEFT JOIN bins USING (user_id)
    WHERE if(product = 'CREDIT', due_day <= '2025-07-31', loan_day <= '2025-07-03')
        AND (paid_day <= '2025-07-03') IS NOT TRUE
), cells AS (
    SELECT product, coalesce(score_bin, 'unscored') AS score_bin,
        CASE WHEN days <= 0 THEN 'current' WHEN days <= 15 THEN '1-15' WHEN days <= 30 THEN '16-30'
            WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' WHEN days <= 180 THEN '91-180'
            ELSE '181+' END AS bucket,
        count(*) AS bill_count, count(DISTINCT user_id) AS user_count, sum(invoice_amt) AS open_amt
    FROM open_bills
    GROUP BY ALL
)
SELECT *, open_amt::DOUBLE / (sum(open_amt) OVER (PARTITION BY product))::DOUBLE AS amt_share FROM cells
