"""DuckDB SQL equivalents of the individual steps of the cover and search jobs."""

from dustjacket.queries.index_sql import SETUP_VECTOR_COLLECTION
from dustjacket.queries.shared_sql import (
    COSINE,
    EXPORTED_VECTORS,
    LATEST_RESPONSES,
    NORM,
    SCORED_COVERS,
    SQUARED_DISTANCE,
    VALID_COVERS,
    VECTOR_QUERIES,
)

_VECTOR_PAIRS_CTE = f"""
{VALID_COVERS}, {EXPORTED_VECTORS},
pairs AS (
    FROM (
        SELECT edition_key, isbn_single, arg_max(vector, cover_id) AS vector
        FROM covers GROUP BY ALL
    )
    JOIN (
        SELECT edition_key, isbn_single, arg_max(vector, export_id) AS query_vector
        FROM exported WHERE vector IS NOT NULL GROUP BY ALL
    ) USING (edition_key, isbn_single)
)"""
_SIMILARITY_RANK = "(row_number() OVER (PARTITION BY probe_id ORDER BY cos_sim DESC, cover_id))::INTEGER"

CORPUS_DOWNLOADS = f"""
WITH {LATEST_RESPONSES}
SELECT image_url, cover_id, http_status, octet_length(body)::INTEGER AS n_bytes,
    CASE WHEN body IS NULL THEN 'no_answer' END AS error
FROM cover_vectors LEFT JOIN latest USING (image_url) WHERE image_url IS NOT NULL"""

EMBEDDED_COVERS = """
SELECT cover_id, len(image_embedding)::INTEGER AS n_values FROM cover_vectors WHERE n_values > 0"""

VECTORS_THROUGH_TEXT = (
    f"WITH {VALID_COVERS} SELECT cover_id, {NORM} AS norm FROM covers"
)

EXPORT_AS_CORPUS = f"""
WITH {EXPORTED_VECTORS}
SELECT export_id AS cover_id, title, image_url,
    sqrt(list_sum([x * x FOR x IN vector])) AS norm
FROM exported"""

FILLED_COLLECTION = f"""
SELECT * EXCLUDE (rows_dropped, rows_now), rows_dropped AS rows_now
FROM ({SETUP_VECTOR_COLLECTION})"""

IDS_AFTER_TWO_INSERTS = f"""
WITH {VALID_COVERS}, {EXPORTED_VECTORS}
SELECT title, count(*) AS ids
FROM (SELECT title FROM covers UNION ALL SELECT title FROM exported WHERE vector IS NOT NULL)
WHERE length(title) <= 500 GROUP BY title"""

EXPORT_COSINES = f"""
WITH {_VECTOR_PAIRS_CTE} SELECT edition_key, isbn_single, {COSINE} AS cos_sim FROM pairs"""

EXPORT_DISTANCES = f"""
WITH {_VECTOR_PAIRS_CTE}
SELECT edition_key, isbn_single, {SQUARED_DISTANCE} AS sq_distance FROM pairs"""

COVERS_WITHIN_DISTANCE = f"""
WITH {VECTOR_QUERIES}, {SCORED_COVERS}
SELECT probe_id, cover_id, sq_distance FROM scored WHERE sq_distance <= 50"""

ALIKE_COVERS_WITHOUT_COPIES = f"""
WITH {VECTOR_QUERIES}, {SCORED_COVERS}
SELECT probe_id, min(cover_id) AS cover_id, title, cos_sim
FROM scored WHERE cos_sim >= 0.65 GROUP BY probe_id, title, cos_sim"""

GET_TOP_COVERS_PER_VECTOR = f"""
WITH {VECTOR_QUERIES}, {SCORED_COVERS}
SELECT probe_id, {_SIMILARITY_RANK} AS rank, cover_id, cos_sim FROM scored QUALIFY rank <= 3"""

GET_RUNNERS_UP_PER_VECTOR = f"""
WITH {VECTOR_QUERIES}, {SCORED_COVERS}
SELECT probe_id, {_SIMILARITY_RANK} - 1 AS rank, cover_id, cos_sim FROM scored QUALIFY rank BETWEEN 1 AND 4"""

GET_NEAREST_TITLES_PER_VECTOR = f"""
WITH {VECTOR_QUERIES}, {SCORED_COVERS}
SELECT probe_id, string_agg(title || chr(10) || chr(10), '' ORDER BY rank) AS titles
FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY sq_distance, cover_id) AS rank
    FROM scored WHERE title IS NOT NULL QUALIFY rank <= 3
)
GROUP BY probe_id"""
