-- uses: final_scores, score_bin_migration
WITH RECURSIVE observed AS (
    SELECT from_bin, to_bin, user_count / sum(user_count) OVER (PARTITION BY from_bin) AS chance
    FROM score_bin_migration
), chances AS (
    FROM observed
    UNION ALL
    SELECT DISTINCT score_bin, score_bin, (score_bin NOT IN (SELECT from_bin FROM observed))::DOUBLE FROM final_scores
), mixes AS (
    SELECT 0 AS months_ahead, score_bin,
        (count(*) FILTER (base_month = (SELECT max(base_month) FROM final_scores)))::DOUBLE AS expected_users
    FROM final_scores
    GROUP BY score_bin
    UNION ALL
    SELECT months_ahead + 1, to_bin, sum(expected_users * chance)
    FROM mixes JOIN chances ON from_bin = score_bin
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM mixes
