-- uses: scoring_inputs, reason_lookup
WITH candidates AS (
    SELECT user_id, base_month, reason_code, signal, is_positive, regexp_extract_all(reason_code, '\S+') AS words,
        row_number() OVER (PARTITION BY user_id, base_month ORDER BY severity DESC, card_order, r.variable) AS place
    FROM reason_lookup r
    JOIN scoring_inputs i USING (user_id, base_month)
    JOIN scorecards c ON c.model_group = i.card_group AND c.variable = r.variable
    WHERE severity > 10
), standing AS (
    SELECT * FROM candidates p
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates n
        WHERE n.user_id = p.user_id AND n.base_month = p.base_month AND p.is_positive AND NOT n.is_positive
            AND len(p.words) >= 2 AND n.words[:-2] = p.words[:-2]
            AND list_sort([n.words[-1], p.words[-1]]) IN (['good', 'poor'], ['stable', 'unstable'], ['high', 'low'])
    )
    QUALIFY place = min(place) OVER (PARTITION BY user_id, base_month, is_positive, reason_code)
), listed AS (
    SELECT user_id, base_month,
        list([reason_code, signal] ORDER BY place) FILTER (is_positive) AS pro,
        list([reason_code, signal] ORDER BY place) FILTER (NOT is_positive) AS con
    FROM standing
    GROUP BY ALL
), slotted AS (
    SELECT user_id, base_month,
        CASE WHEN pro IS NULL AND con IS NULL THEN ['Overall credit and usage pattern', 'negative']
            ELSE pro[1] END AS s1,
        pro[2] AS s2, con[1] AS s3, con[2] AS s4,
        CASE
            WHEN card_group IN ('mob0', 'inactive') THEN ['No active loan', 'negative']
            WHEN card_group = 'od' THEN ['Poor credit history', 'negative']
            WHEN card_group = 'mob12+' THEN ['Loyal customer', 'positive']
        END AS automatic,
        CASE WHEN NOT list_contains([s1[1], s2[1], s3[1], s4[1]], automatic[1]) THEN automatic END AS s5
    FROM scoring_inputs LEFT JOIN listed USING (user_id, base_month)
)
SELECT user_id, base_month,
    s1[1] AS reason_1, s2[1] AS reason_2, s3[1] AS reason_3, s4[1] AS reason_4, s5[1] AS reason_5,
    s1[2] AS signal_1, s2[2] AS signal_2, s3[2] AS signal_3, s4[2] AS signal_4, s5[2] AS signal_5
FROM slotted
