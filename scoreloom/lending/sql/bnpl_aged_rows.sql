-- Every dated invoice row with its overdue days at the end of each base month.
-- uses: bnpl_invoice_payment_rows, pool_calendar
SELECT *,
    CASE
        WHEN payment_type = 'PAYMENT' AND is_covered AND paid_day <= cut_off THEN paid_day - due_day
        WHEN payment_type IS NULL THEN cut_off - due_day
        WHEN payment_type = 'PAYMENT' AND NOT is_covered AND paid_day IS NOT NULL THEN cut_off - due_day
        ELSE 0
    END::INT AS od
FROM (
    SELECT *, last_day(as_of) AS cut_off,
        CASE WHEN paid_day <= cut_off THEN coalesce(paid_amt, 0) END AS timely,
        coalesce(CASE invoice_type
            WHEN 'UNSTRICTED_1' THEN coalesce(sum(timely) OVER invoice, 0) >= principal_amt
            WHEN 'STRICTED_4' THEN coalesce(max(timely) OVER invoice, 0) >= invoice_amt
        END, false) AS is_covered
    FROM bnpl_invoice_payment_rows JOIN pool_calendar ON due_day IS NOT NULL
    WINDOW invoice AS (PARTITION BY invoice_id, base_month)
)
