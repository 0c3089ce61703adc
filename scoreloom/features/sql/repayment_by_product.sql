-- The repayment features of each person in each lending product.
-- uses: bnpl_overdue_days, lease_invoice_days, person_user_map
WITH billed AS (
    SELECT product, user_id, invoice_id, invoice_amt, due_date::DATE AS due_day, fully_paid_date::DATE AS paid_day,
        invoice_type, 'MONTHLY' AS regular_type, 0 AS least_od
    FROM invoices JOIN user_accounts USING (account_id)
    WHERE product = 'CREDIT'
    UNION ALL
    SELECT product, user_id, invoice_id, invoice_amt, due_day, paid_day, invoice_type, 'SCHEDULED', NULL
    FROM lease_invoice_days JOIN loans USING (loan_id) JOIN user_accounts USING (account_id)
    WHERE product = 'LEASE' AND is_staff_deal = 0
), aged AS (
    SELECT product, user_id, invoice_id, invoice_amt AS amt, due_day,
        greatest(CASE WHEN paid_day < '2025-08-01' THEN paid_day ELSE DATE '2025-07-01' END - due_day, least_od) AS od,
        CASE WHEN invoice_type = regular_type THEN od END AS late,
        invoice_type = 'INSTANT' AND paid_day < '2025-08-01' AS is_instant
    FROM billed
    WHERE invoice_amt > 0 AND due_day BETWEEN '2023-07-01' AND '2025-06-30'
    UNION ALL
    SELECT 'BNPL', user_id, invoice_id, invoice_amt, due_day, od, CASE WHEN payment_type = 'PAYMENT' THEN od END, false
    FROM bnpl_overdue_days
)
SELECT product, register_based_id, 202507 AS base_month,
    coalesce(sum(amt) FILTER (late > 0), 0) AS od_inv_amt_w_2y,
    coalesce(sum(amt) FILTER (late BETWEEN 16 AND 30), 0) AS od_30_inv_amt_w_2y,
    coalesce(sum(amt) FILTER (late BETWEEN 31 AND 60), 0) AS od_60_inv_amt_w_2y,
    coalesce(sum(amt) FILTER (late BETWEEN 91 AND 180), 0) AS od_180_inv_amt_w_2y,
    max(od)::INT AS max_od_w_2y,
    sum(od)::BIGINT AS sum_od_w_2y,
    coalesce(sum(amt) FILTER (in_1y AND late > 0), 0) AS od_inv_amt_w_1y,
    coalesce(sum(amt) FILTER (in_1y AND late BETWEEN 16 AND 30), 0) AS od_30_inv_amt_w_1y,
    coalesce(sum(amt) FILTER (in_6m AND late > 0), 0) AS od_inv_amt_w_6m,
    coalesce(sum(amt) FILTER (in_6m AND late BETWEEN 1 AND 15), 0) AS od_15_inv_amt_w_6m,
    count(DISTINCT invoice_id) FILTER (in_6m AND late BETWEEN 16 AND 30) AS od_30_inv_cnt_w_6m,
    coalesce(sum(amt) FILTER (in_6m AND late BETWEEN 16 AND 30), 0) AS od_30_inv_amt_w_6m,
    coalesce(sum(amt) FILTER (in_6m AND late BETWEEN 61 AND 90), 0) AS od_90_inv_amt_w_6m,
    (max(od) FILTER (in_6m))::INT AS max_od_w_6m,
    coalesce(sum(amt) FILTER (is_instant), 0) AS instant_inv_amt_w_2y,
    count(*) FILTER (in_6m AND is_instant) AS instant_inv_cnt_w_6m
FROM (SELECT *, due_day >= '2024-07-01' AS in_1y, due_day >= '2025-01-01' AS in_6m FROM aged)
JOIN person_user_map USING (user_id)
GROUP BY product, register_based_id
