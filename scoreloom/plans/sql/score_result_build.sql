-- uses: final_scores, top_reasons, dimension_ranks
SELECT * EXCLUDE (model_group, card_group, raw_score)
FROM final_scores JOIN top_reasons USING (user_id, base_month) JOIN dimension_ranks USING (user_id, base_month)
