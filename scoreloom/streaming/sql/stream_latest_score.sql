-- uses: final_scores, top_reasons
SELECT user_id, base_month, score, score_bin, reason_1, reason_3,
    lag(score) OVER (PARTITION BY user_id ORDER BY base_month) AS previous_score
FROM final_scores JOIN top_reasons USING (user_id, base_month)
QUALIFY base_month = max(base_month) OVER (PARTITION BY user_id)
