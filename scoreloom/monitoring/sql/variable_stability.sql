-- uses: scorecard_points
WITH counted AS (
    SELECT card_group, variable, base_month, coalesce(bin_no, 0) AS cell, count(*) AS n
    FROM scorecard_points
    GROUP BY ALL
), shares AS (
    SELECT *, (coalesce(n, 0) + 0.5) / (sum(n) OVER this_month + 0.5 * count(*) OVER this_month) AS part
    FROM (SELECT DISTINCT card_group, variable, base_month FROM counted)
    NATURAL JOIN (SELECT DISTINCT card_group, variable, cell FROM counted)
    NATURAL LEFT JOIN counted
    WINDOW this_month AS (PARTITION BY card_group, variable, base_month)
), baseline AS (
    SELECT * FROM shares QUALIFY base_month = min(base_month) OVER (PARTITION BY card_group)
)
SELECT card_group, variable, m.base_month, sum(m.n)::BIGINT AS row_count,
    sum((m.part - b.part) * ln(m.part / b.part)) AS psi
FROM shares m JOIN baseline b USING (card_group, variable, cell)
WHERE m.base_month > b.base_month
GROUP BY ALL
