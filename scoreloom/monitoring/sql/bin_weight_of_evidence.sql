-- uses: scorecard_points
WITH counted AS (
    SELECT card_group, variable, coalesce(bin_no, 0) AS bin_no,
        count(*) FILTER (went_bad = 0) AS good_count, count(*) FILTER (went_bad = 1) AS bad_count
    FROM scorecard_points JOIN feature_history USING (user_id, base_month)
    WHERE went_bad IN (0, 1)
    GROUP BY ALL
), shares AS (
    SELECT *,
        (good_count + 0.5) / sum(good_count + 0.5) OVER (PARTITION BY card_group, variable) AS g,
        (bad_count + 0.5) / sum(bad_count + 0.5) OVER (PARTITION BY card_group, variable) AS b
    FROM counted
)
SELECT * EXCLUDE (g, b), ln(b / g) AS woe,
    sum((b - g) * ln(b / g)) OVER (PARTITION BY card_group, variable) AS information_value
FROM shares
