-- uses: scorecard_points
WITH entries AS (
    SELECT model_group AS card_group, variable, place, entry.points AS library_points, entry.reason_code, entry.signal,
        regexp_full_match(lower(entry.customer_facing), '\s*(true|1|yes)\s*') AS is_shown,
        min(place) OVER (PARTITION BY model_group, variable, entry.points) AS first_place,
        max(entry.points) OVER (PARTITION BY model_group, variable) AS best
    FROM (
        SELECT model_group, variable, unnest(reasons) AS entry, generate_subscripts(reasons, 1) AS place
        FROM scorecards
    )
    WHERE entry.points IS NOT NULL
), chosen AS (
    SELECT * FROM scorecard_points JOIN entries USING (card_group, variable)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, base_month, variable
        ORDER BY (library_points >= 0) = (points >= 0) DESC, abs(library_points - points), first_place, place DESC
    )
)
SELECT user_id, base_month, variable, points, library_points, reason_code, signal,
    regexp_full_match(lower(signal), '\s*positive\s*') IS TRUE AS is_positive,
    CASE WHEN is_positive THEN points ELSE best - points END AS severity
FROM chosen
WHERE is_shown AND reason_code IS NOT NULL
