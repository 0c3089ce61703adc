-- uses: bnpl_pool_overdue, bnpl_aged_rows
SELECT *, model_od = 0 AND former_model_od > 0 AS newly_overdue
FROM (
    SELECT user_id, model_od,
        greatest(coalesce(max(od) FILTER (due_day BETWEEN '2025-01-01' AND '2025-07-31'), 0), 0) AS former_model_od
    FROM bnpl_pool_overdue JOIN bnpl_aged_rows USING (user_id, base_month)
    GROUP BY ALL
)
