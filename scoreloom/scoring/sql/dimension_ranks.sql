-- uses: scoring_inputs, scorecard_points
WITH bounds AS (
    SELECT model_group AS card_group, variable, dimension,
        sum(list_min(listed)) OVER (PARTITION BY dimension) AS low,
        sum(list_max(listed)) OVER (PARTITION BY dimension) AS high
    FROM (SELECT *, [r.points FOR r IN reasons] AS listed FROM scorecards)
    WHERE list_count(listed) > 0
), rated AS (
    SELECT user_id, base_month, dimension,
        (500000 * greatest(sum(points) - low, 0))::HUGEINT AS earned, (10000 * (high - low))::HUGEINT AS span,
        earned // span AS tenths, 2 * (earned % span) AS rest,
        (tenths + (rest > span OR rest = span AND tenths % 2 = 1)::INT) / 10 AS rating
    FROM scorecard_points JOIN bounds USING (card_group, variable)
    WHERE high <> low
    GROUP BY user_id, base_month, dimension, low, high
)
SELECT user_id, base_month,
    greatest(1, max(rating) FILTER (dimension = 'Identity characteristic')) AS identity_characteristic_rank,
    greatest(1, max(rating) FILTER (dimension = 'Credit history')) AS credit_history_rank,
    greatest(1, max(rating) FILTER (dimension = 'Fullfillment capacity')) AS fullfillment_capacity_rank,
    greatest(1, max(rating) FILTER (dimension = 'Behavioral preference')) AS behavioral_preference_rank
FROM scoring_inputs LEFT JOIN rated USING (user_id, base_month)
GROUP BY ALL
