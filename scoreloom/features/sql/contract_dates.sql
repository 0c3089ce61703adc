SELECT user_id, epoch_ms(coalesce(signed, filed, identified)::BIGINT)::DATE AS contract_date,
    CASE
        WHEN signed IS NOT NULL THEN 'signedAt'
        WHEN filed IS NOT NULL THEN 'FILE'
        WHEN identified IS NOT NULL THEN 'IDENTIFIER'
    END AS found_by
FROM (
    SELECT user_id,
        nullif(regexp_extract(ims_account, 'signedAt[^0-9]*([0-9]{13})', 1), '') AS signed,
        nullif(regexp_extract(ims_account, 'FILE_([0-9]{13})', 1), '') AS filed,
        nullif(regexp_extract(ims_account, 'IDENTIFIER_([0-9]{13})', 1), '') AS identified
    FROM wallet_users
)
