-- uses: top_reasons, scoring_inputs
SELECT base_month, card_group,
    row_number() OVER (
        PARTITION BY base_month, card_group ORDER BY count(DISTINCT user_id) DESC, reason_code
    )::INT AS place,
    reason_code, count(DISTINCT user_id) AS user_count, count(DISTINCT user_id) / everyone AS user_share
FROM (
    SELECT user_id, base_month, card_group, count(*) OVER (PARTITION BY base_month, card_group) AS everyone,
        unnest([reason_1, reason_2, reason_3, reason_4, reason_5]) AS reason_code
    FROM top_reasons JOIN scoring_inputs USING (user_id, base_month)
)
WHERE reason_code IS NOT NULL
GROUP BY base_month, card_group, reason_code, everyone
QUALIFY place <= 5
