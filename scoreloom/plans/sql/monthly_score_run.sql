-- uses: feature_history, score_result_build, target_pool_build
SELECT p.register_based_id, p.user_id, s.* EXCLUDE (user_id)
FROM target_pool_build p JOIN score_result_build s ON s.user_id = p.register_based_id
