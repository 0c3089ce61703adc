-- uses: bnpl_pool_by_month, bnpl_aged_rows
SELECT user_id, base_month, mob,
    greatest(coalesce(max(od) FILTER (due_day < date_trunc('month', as_of)), 0), 0) AS model_od
FROM bnpl_pool_by_month JOIN bnpl_aged_rows USING (user_id, base_month)
WHERE date_diff('month', as_of, due_day) BETWEEN -6 AND 12
GROUP BY ALL
