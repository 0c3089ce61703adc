-- uses: final_scores
SELECT later.base_month, earlier.score_bin AS from_bin, later.score_bin AS to_bin,
    count(*) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY later.base_month, earlier.score_bin) AS move_share,
    avg(later.score - earlier.score) AS mean_change
FROM final_scores earlier
JOIN final_scores later ON later.user_id = earlier.user_id
    AND later.base_month = earlier.base_month + CASE WHEN earlier.base_month % 100 = 12 THEN 89 ELSE 1 END
GROUP BY later.base_month, earlier.score_bin, later.score_bin
