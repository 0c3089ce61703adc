-- uses: payment_funding_match, person_user_map
WITH months AS (
    SELECT register_based_id, month(transaction_date) AS month_no,
        count(*) AS n,
        count(*) FILTER (ptype IS DISTINCT FROM 'Credit') AS n_other,
        count(*) FILTER (hour(transaction_date) < 6) AS n_night,
        count(*) FILTER (hour(transaction_date) BETWEEN 6 AND 11) AS n_morning,
        coalesce(sum(amount), 0) AS amt,
        coalesce(sum(amount) FILTER (ptype = 'Credit'), 0) AS amt_credit,
        coalesce(sum(amount) FILTER (ptype IS DISTINCT FROM 'Credit'), 0) AS amt_other,
        coalesce(sum(amount) FILTER (ptype = 'Saved card'), 0) AS amt_card
    FROM payment_funding_match JOIN person_user_map USING (user_id)
    WHERE transaction_date < '2025-07-01'
    GROUP BY ALL
)
SELECT register_based_id, 202507 AS base_month,
    max(n) AS max_trans_cnt_w_6m,
    round(coalesce(stddev(amt), 0)::DECIMAL(38, 8), 2)::DOUBLE AS std_trans_amt_w_6m,
    coalesce(sum(amt) FILTER (month_no = 6), 0) AS sum_trans_amt_w_1m,
    max(amt_credit) AS max_trans_amt_credit_w_6m,
    round(coalesce(stddev(amt_credit), 0)::DECIMAL(38, 8), 2)::DOUBLE AS std_trans_amt_credit_w_6m,
    coalesce(sum(amt_card) FILTER (month_no = 6), 0) AS sum_trans_amt_card_w_1m,
    round(coalesce(stddev(n_night), 0)::DECIMAL(38, 8), 2)::DOUBLE AS std_trans_cnt_night_w_6m,
    sum(n_morning)::BIGINT AS sum_trans_cnt_morning_w_6m,
    coalesce(sum(n_other) FILTER (month_no = 6), 0)::BIGINT AS sum_trans_cnt_non_credit_w_1m,
    sum(amt_other) AS sum_trans_amt_non_credit_w_6m,
    CASE WHEN max(month_no) >= 4
        THEN round(coalesce(stddev(amt_other) FILTER (month_no >= 4), 0)::DECIMAL(38, 8), 2)::DOUBLE
    END AS std_trans_amt_non_credit_w_3m,
    count(*) AS distinct_transaction_months_w_6m
FROM months
GROUP BY register_based_id
