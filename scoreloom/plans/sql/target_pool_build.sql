-- uses: product_pool_union
SELECT *,
    CASE WHEN mob = 0 THEN '0' WHEN mob <= 6 THEN '1-6' WHEN mob <= 12 THEN '7-12' ELSE '12+' END AS mob_group,
    (model_od > 90)::INT AS model_event
FROM (
    SELECT DISTINCT coalesce(p.register_based_id, user_id) AS register_based_id, user_id, base_month,
        max(p.mob) OVER person AS mob, max(coalesce(p.model_od, 0)) OVER person AS model_od
    FROM product_pool_union p
    WINDOW person AS (PARTITION BY coalesce(p.register_based_id, user_id))
)
WHERE mob >= 0
