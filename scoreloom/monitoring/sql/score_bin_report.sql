-- uses: final_scores
SELECT base_month, score_bin,
    count(*) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY base_month) AS user_share,
    avg(score) AS mean_score,
    count(*) FILTER (went_bad IN (0, 1)) AS labelled_count,
    count(*) FILTER (went_bad = 1) AS bad_count,
    bad_count / nullif(labelled_count, 0) AS bad_rate
FROM final_scores JOIN feature_history USING (user_id, base_month)
GROUP BY base_month, score_bin
