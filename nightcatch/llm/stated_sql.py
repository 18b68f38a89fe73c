"""Reference SQL that tests compare the queries against. Covers what DuckDB can express and is not meant to scale."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT row_number() OVER () AS row, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.row, query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.row != other.row
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

SOURCE_SIZES = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
