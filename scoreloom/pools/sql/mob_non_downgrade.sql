WITH RECURSIVE numbered AS (
    SELECT user_id, base_month, mob, base_month // 100 * 12 + base_month % 100 AS month_no,
        row_number() OVER (PARTITION BY user_id ORDER BY base_month) AS place
    FROM feature_history
), corrected AS (
    SELECT *, mob AS fixed FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*,
        CASE WHEN (n.mob > 0, n.mob > 6, n.mob > 12) < (c.fixed > 0, c.fixed > 6, c.fixed > 12)
            THEN c.fixed + n.month_no - c.month_no ELSE n.mob END
    FROM corrected c JOIN numbered n ON n.user_id = c.user_id AND n.place = c.place + 1
)
SELECT user_id, base_month, mob, fixed AS corrected_mob,
    CASE WHEN fixed <= 0 THEN '0' WHEN fixed <= 6 THEN '1-6' WHEN fixed <= 12 THEN '7-12' ELSE '12+' END AS mob_group
FROM corrected
