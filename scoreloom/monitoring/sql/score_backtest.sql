-- uses: final_scores
WITH counted AS (
    SELECT coalesce(s.card_group, 'all') AS card, score,
        count(*) FILTER (went_bad = 0) AS good, count(*) FILTER (went_bad = 1) AS bad
    FROM final_scores s JOIN feature_history USING (user_id, base_month)
    WHERE went_bad IN (0, 1) AND score IS NOT NULL
    GROUP BY GROUPING SETS ((s.card_group, score), (score))
), accumulated AS (
    SELECT *, sum(good) OVER so_far AS goods, sum(bad) OVER so_far AS bads,
        nullif(sum(good) OVER whole, 0) AS all_good, nullif(sum(bad) OVER whole, 0) AS all_bad
    FROM counted
    WINDOW whole AS (PARTITION BY card), so_far AS (PARTITION BY card ORDER BY score)
)
SELECT card AS card_group, sum(good)::BIGINT AS good_count, sum(bad)::BIGINT AS bad_count,
    sum(bad * (all_good - goods + good / 2)) / max(all_good * all_bad) AS auc,
    max(abs(bads / all_bad - goods / all_good)) AS ks
FROM accumulated
GROUP BY card
