"""DuckDB SQL for the exact searches, using brute-force scoring of every pair."""

from dustjacket.queries.shared_sql import (
    COMMON_SUBJECT_QUERIES,
    COSINE,
    DUMP_EDITIONS,
    ENCODED_TEXTS,
    PLAIN_DESCRIPTION,
    SCORED_COVERS,
    SENTENCE_QUERIES,
    VECTOR_QUERIES,
)

_COSINE_RANK = "(row_number() OVER (PARTITION BY query_id ORDER BY cos_sim DESC, cover_id))::INTEGER"

SEARCH_BY_TEXT = f"""
WITH {SENTENCE_QUERIES}, {SCORED_COVERS}
SELECT query_id, {_COSINE_RANK} - 1 AS rank, cover_id, title, description, image_url, cos_sim
FROM (FROM scored QUALIFY cover_id = min(cover_id) OVER (PARTITION BY query_id, title, cos_sim))
QUALIFY rank BETWEEN 1 AND 15"""

SEARCH_WITHOUT_DEDUP = f"""
WITH {SENTENCE_QUERIES}, {SCORED_COVERS}
SELECT query_id, {_COSINE_RANK} - 1 AS rank, cover_id, title, {PLAIN_DESCRIPTION} AS description,
    image_url, cos_sim
FROM scored QUALIFY rank BETWEEN 1 AND 4"""

SEARCH_WITHIN_SELECTION = f"""
WITH {DUMP_EDITIONS}, {SENTENCE_QUERIES}, {SCORED_COVERS},
best_per_edition AS (
    FROM scored WHERE edition_key IN (SELECT edition_key FROM editions WHERE selected)
    QUALIFY row_number() OVER (
        PARTITION BY query_id, edition_key ORDER BY cos_sim DESC, cover_id
    ) = 1
)
SELECT query_id, {_COSINE_RANK} AS rank, edition_key, cover_id, title, cos_sim
FROM best_per_edition QUALIFY rank <= 15"""

SEARCH_COVERS_AND_DESCRIPTIONS = f"""
WITH descriptions AS (SELECT cover_id, {PLAIN_DESCRIPTION} AS text FROM cover_vectors),
texts AS (SELECT text FROM descriptions UNION SELECT sentence FROM query_sentences),
{ENCODED_TEXTS},
queries AS (
    SELECT query_id, text_vector AS query_vector
    FROM query_sentences JOIN encoded ON text = sentence
),
{SCORED_COVERS},
described AS (
    SELECT query_id, cover_id, {COSINE} AS description_sim
    FROM queries,
        (SELECT cover_id, text_vector AS vector FROM descriptions JOIN encoded USING (text))
),
merged AS (
    SELECT *, coalesce((cos_sim + description_sim) / 2, cos_sim) AS score
    FROM scored LEFT JOIN described USING (query_id, cover_id)
    QUALIFY cover_id = min(cover_id) OVER (PARTITION BY query_id, title, score)
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, cover_id))::INTEGER AS rank,
    cover_id, title, cos_sim AS cover_sim, description_sim, score
FROM merged QUALIFY rank <= 15"""

COSINE_SIMILARITY_JOIN = f"""
WITH {VECTOR_QUERIES}, {SCORED_COVERS}
SELECT probe_id, cover_id, title, cos_sim FROM scored WHERE cos_sim >= 0.65"""

EXACT_L2_NEIGHBOURS = f"""
WITH {VECTOR_QUERIES}, {SCORED_COVERS}
SELECT probe_id,
    (row_number() OVER (PARTITION BY probe_id ORDER BY sq_distance, cover_id))::INTEGER AS rank,
    cover_id, title, sq_distance
FROM scored QUALIFY rank <= 3"""

METRIC_AGREEMENT = f"""
WITH {SENTENCE_QUERIES}, {SCORED_COVERS},
ranked AS (
    SELECT query_id, cover_id, {_COSINE_RANK} AS by_cosine,
        row_number() OVER (PARTITION BY query_id ORDER BY sq_distance, cover_id) AS by_distance
    FROM scored
)
SELECT query_id, min(cover_id) FILTER (by_cosine = 1) AS best_cosine_id,
    min(cover_id) FILTER (by_distance = 1) AS best_l2_id,
    (count(*) FILTER (by_cosine <= 15 AND by_distance <= 15))::INTEGER AS shared,
    min(by_distance) FILTER (by_cosine = 1) AS l2_rank_of_best_cosine
FROM queries LEFT JOIN ranked USING (query_id) GROUP BY query_id"""

SUBJECT_SEARCH_PRECISION = f"""
WITH {COMMON_SUBJECT_QUERIES}, {SCORED_COVERS},
hits AS (
    SELECT subject, edition_key,
        (row_number() OVER (PARTITION BY subject ORDER BY cos_sim DESC, cover_id))::INTEGER AS rank
    FROM scored QUALIFY rank <= 15
)
SELECT subject, count(rank)::INTEGER AS hits, count(listed)::INTEGER AS relevant,
    count(listed) / nullif(count(rank), 0) AS hit_precision,
    min(rank) FILTER (listed) AS first_relevant_rank
FROM queries
LEFT JOIN hits USING (subject)
LEFT JOIN (SELECT DISTINCT *, true AS listed FROM listings) USING (edition_key, subject)
GROUP BY subject"""
