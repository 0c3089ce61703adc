-- uses: scoring_inputs
WITH numbers AS (
    FROM (SELECT * EXCLUDE (mob_group, model_group, card_group, last_kyctype_true) FROM scoring_inputs)
    UNPIVOT (number FOR variable IN (COLUMNS(* EXCLUDE (user_id, base_month))))
), valued AS (
    SELECT user_id, base_month, variable, card_group, bins, number,
        CASE WHEN variable = 'last_kyctype_true' THEN last_kyctype_true END AS word
    FROM scoring_inputs i
    JOIN scorecards c ON c.model_group = i.card_group AND c.variable <> 'basepoints'
    LEFT JOIN numbers USING (user_id, base_month, variable)
), binned AS (
    SELECT *, list_position([
        CASE
            WHEN number IS NOT NULL THEN coalesce(b.lo, b.hi) IS NOT NULL
                AND (b.lo IS NULL OR b.lo <= number) AND (b.hi IS NULL OR number < b.hi)
            WHEN word IS NOT NULL THEN b.level = word
            ELSE b.is_missing
        END FOR b IN bins], true) AS bin_no
    FROM valued
)
SELECT user_id, base_month, variable, card_group, bin_no, coalesce(bins[bin_no].points, 0) AS points FROM binned
