SELECT model_group, variable,
    len(bins)::INT AS bin_count,
    len([b FOR b IN bins IF b.is_missing]) > 0 AS has_missing_bin,
    CASE WHEN len(ranges) > 0 THEN ranges[1].lo IS NULL AND ranges[-1].hi IS NULL
        AND len([i FOR i IN range(1, len(ranges)) IF ranges[i].hi = ranges[i + 1].lo]) = len(ranges) - 1
    END AS is_contiguous,
    list_unique(listed)::INT AS reason_count,
    len([i FOR i IN range(1, len(listed)) IF list_contains(listed[i + 1:], listed[i])])::INT AS overruled_reasons,
    len([b FOR b IN bins IF NOT coalesce(list_contains(listed, b.points), false)])::INT AS unmatched_bins
FROM (
    SELECT *, [b FOR b IN bins IF b.lo IS NOT NULL OR b.hi IS NOT NULL] AS ranges, [r.points FOR r IN reasons] AS listed
    FROM scorecards
    WHERE variable <> 'basepoints'
)
