-- The as-of days of the default backfill. The last one is the default as-of day.
SELECT * FROM (VALUES (DATE '2025-05-03', 202505), (DATE '2025-06-03', 202506), (DATE '2025-07-03', 202507))
    AS days(as_of, base_month)
