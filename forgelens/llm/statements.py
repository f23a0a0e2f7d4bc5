"""DuckDB reference SQL defining the results of selected queries. Expects one view per table."""

RANKED_SEARCH = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, item_id, text FROM benchmark
),
tokens AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM tokens WHERE is_document GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
corpus AS (SELECT count(*) AS documents, sum(n) AS length FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, documents
),
norms AS (SELECT doc_id, 25 + (75 * n * documents) // length AS m FROM lengths, corpus),
scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM tokens JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    WHERE NOT is_document
    GROUP BY ALL
)
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
