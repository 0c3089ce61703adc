-- uses: scoring_inputs, scorecard_points
WITH bases AS (
    SELECT model_group AS card_group, coalesce(max(bins[1].points) FILTER (variable = 'basepoints'), 0) AS base
    FROM scorecards
    GROUP BY ALL
), sums AS (
    SELECT user_id, base_month, sum(points) AS points FROM scorecard_points GROUP BY ALL
), totals AS (
    SELECT user_id, base_month, model_group, card_group, base + coalesce(points, 0) AS raw_score,
        CASE WHEN raw_score IS NOT NULL THEN greatest(200, raw_score
            + CASE model_group WHEN 'mob0' THEN 40 WHEN 'od' THEN -10 WHEN 'inactive' THEN -50 ELSE 0 END)
        END AS score
    FROM scoring_inputs LEFT JOIN bases USING (card_group) LEFT JOIN sums USING (user_id, base_month)
)
SELECT *,
    CASE WHEN score IS NULL THEN 'nan'
        ELSE (10 - len([edge FOR edge IN [245, 310, 370, 425, 470, 510, 545, 585, 630] IF edge <= score]))::VARCHAR
    END AS score_bin
FROM totals
