-- uses: final_scores, person_user_map, bills
WITH windows AS (
    SELECT user_id, base_month, score, make_date(base_month // 100, base_month % 100, 1) AS first_day,
        (first_day + INTERVAL 12 MONTH)::DATE - 1 AS full_end, least(full_end, DATE '2025-07-03') AS end_day
    FROM final_scores
), relatives AS (
    SELECT a.user_id, b.user_id AS holder FROM person_user_map a JOIN person_user_map b USING (register_based_id)
    UNION
    SELECT user_id, user_id FROM windows
), records AS (
    SELECT w.user_id, w.base_month, count(*) AS bill_count,
        max(greatest(least(b.paid_day, w.end_day) - b.due_day, 0))::INT AS worst_od
    FROM windows w
    JOIN relatives r ON r.user_id = w.user_id
    JOIN bills b ON b.user_id = r.holder AND b.due_day BETWEEN w.first_day AND w.end_day
    GROUP BY ALL
)
SELECT user_id, base_month, score, coalesce(bill_count, 0) AS bill_count, worst_od,
    CASE WHEN worst_od > 90 THEN 'bad' WHEN end_day < full_end THEN 'open' WHEN worst_od >= 0 THEN 'good'
        ELSE 'no_bills' END AS outcome
FROM windows LEFT JOIN records USING (user_id, base_month)
