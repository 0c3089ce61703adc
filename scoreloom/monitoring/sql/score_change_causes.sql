-- uses: final_scores, scorecard_points
WITH moves AS (
    SELECT later.user_id, later.base_month, earlier.base_month AS month_before,
        earlier.score_bin AS from_bin, later.score_bin AS to_bin, later.score - earlier.score AS score_change,
        later.card_group <> earlier.card_group AS card_changed
    FROM final_scores earlier
    JOIN final_scores later ON later.user_id = earlier.user_id
        AND later.base_month = earlier.base_month + CASE WHEN earlier.base_month % 100 = 12 THEN 89 ELSE 1 END
    WHERE later.score_bin <> earlier.score_bin AND later.score <> earlier.score
), changes AS (
    SELECT m.user_id, m.base_month, score_change, variable,
        sum(CASE WHEN p.base_month = m.base_month THEN points ELSE -points END) AS points_change
    FROM moves m JOIN scorecard_points p ON p.user_id = m.user_id AND p.base_month IN (m.base_month, m.month_before)
    GROUP BY m.user_id, m.base_month, score_change, variable
), causes AS (
    SELECT user_id, base_month, variable, points_change
    FROM changes
    WHERE sign(points_change) = sign(score_change)
    QUALIFY row_number() OVER (PARTITION BY user_id, base_month ORDER BY abs(points_change) DESC, variable) = 1
)
SELECT user_id, base_month, from_bin, to_bin, score_change, card_changed, variable, points_change
FROM moves LEFT JOIN causes USING (user_id, base_month)
