-- uses: product_pools_by_month
WITH RECURSIVE members AS (
    SELECT coalesce(register_based_id, user_id) AS person, * FROM product_pools_by_month
), numbered AS (
    SELECT person, base_month, max(mob) AS mob, max(coalesce(model_od, 0)) AS model_od,
        row_number() OVER (PARTITION BY person ORDER BY base_month) AS place
    FROM members
    GROUP BY person, base_month
), corrected AS (
    SELECT * FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.person, n.base_month,
        CASE WHEN (n.mob > 0)::INT + (n.mob > 6)::INT + (n.mob > 12)::INT
                < (c.mob > 0)::INT + (c.mob > 6)::INT + (c.mob > 12)::INT
            THEN c.mob + n.base_month - c.base_month ELSE n.mob END,
        n.model_od, n.place
    FROM corrected c JOIN numbered n ON n.person = c.person AND n.place = c.place + 1
)
SELECT DISTINCT person AS register_based_id, m.user_id, base_month, c.mob, c.model_od,
    CASE WHEN c.mob = 0 THEN '0' WHEN c.mob <= 6 THEN '1-6' WHEN c.mob <= 12 THEN '7-12' ELSE '12+' END AS mob_group,
    (c.model_od > 90)::INT AS model_event
FROM corrected c JOIN members m USING (person, base_month)
WHERE c.mob >= 0
