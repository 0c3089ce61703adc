"""DuckDB reference SQL defining the expected results of three corpus queries. Spark never runs these."""

BOILERPLATE_REMOVAL_SQL = """
WITH pages AS (SELECT doc_id, source, coalesce(source, '') AS site, text, string_split(text, chr(10)) AS parts
               FROM documents),
lines AS (SELECT doc_id, site, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM pages),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS wording FROM lines),
boilerplate AS (
    SELECT site, wording, true AS goes
    FROM trimmed JOIN (SELECT site, count(*) AS total FROM pages GROUP BY site) USING (site)
    WHERE wording <> ''
    GROUP BY site, wording, total
    HAVING count(DISTINCT doc_id) >= 3 AND 20 * count(DISTINCT doc_id) > total),
cleaned AS (
    SELECT doc_id, count(goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text
    FROM trimmed LEFT JOIN boilerplate USING (site, wording)
    GROUP BY doc_id)
SELECT doc_id, source, cleaned.text, coalesce(removed, 0)::INTEGER AS removed_lines
FROM pages LEFT JOIN cleaned USING (doc_id)
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads),
records AS (SELECT *, strlen(payload) >= 100 AND first_id < page_id AS is_revisit FROM firsts)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to
FROM records
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""
