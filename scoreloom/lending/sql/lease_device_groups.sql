SELECT loan_id, model_name, product_type,
    CASE
        WHEN model_name ILIKE '%pomphone%' THEN 'phone_pomra'
        WHEN model_name ILIKE '%pomra%watch%' THEN 'watch_pomra'
        WHEN model_name ILIKE '%pompod%' THEN 'accessory_pomra'
        WHEN model_name ILIKE '%sorvik%watch%' OR model_name ILIKE '%sorvik%band%'
            OR model_name ILIKE '%nebrix%watch%' OR model_name ILIKE '%nebrix%band%' THEN 'watch_sorvik'
        WHEN model_name ILIKE '%nebrix%buds%' OR model_name ILIKE '%sorvik%adapter%' THEN 'accessory_sorvik'
        WHEN model_name ILIKE '%sorvik%' OR model_name ILIKE '%nebrix%' THEN 'phone_sorvik'
        WHEN model_name ILIKE '%hanlu%watch%' OR model_name ILIKE '%hanlu%band%'
            OR model_name ILIKE '%hanlu%fit%' THEN 'watch_hanlu'
        WHEN model_name ILIKE '%hanlu%buds%' THEN 'accessory_hanlu'
        WHEN model_name ILIKE '%hanlu%' THEN 'phone_hanlu'
        WHEN model_name ILIKE '%zetu%' THEN 'phone_zetu'
        WHEN model_name ILIKE '%adapter%' THEN 'accessory_adapter'
        ELSE 'other'
    END AS device_group
FROM (
    SELECT loan_id, CASE WHEN json_valid(products) THEN json_extract(products, '$[0]') END AS device,
        device ->> 'modelName' AS model_name,
        coalesce(device ->> 'type', device ->> 'inventoryType') AS product_type
    FROM loans JOIN user_accounts USING (account_id)
    WHERE product = 'LEASE' AND status NOT IN ('PENDING', 'CANCELLED')
)
