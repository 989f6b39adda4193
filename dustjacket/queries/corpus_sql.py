"""DuckDB SQL equivalents of the corpus queries."""

from dustjacket.queries.shared_sql import (
    COMMON_SUBJECT_QUERIES,
    COSINE,
    CURRENT_RECORDS,
    ENCODED_TEXTS,
    EXPORTED_VECTORS,
    NORM,
    PLAIN_DESCRIPTION,
    SCORED_COVERS,
    VALID_COVERS,
)

BUILD_SEARCH_CORPUS = f"""
WITH {EXPORTED_VECTORS}
SELECT export_id, edition_key, isbn_single, title, {PLAIN_DESCRIPTION} AS description, image_url,
    vector::FLOAT[] AS image_embedding
FROM exported WHERE vector IS NOT NULL"""

VALIDATE_VECTORS = f"""
WITH {VALID_COVERS}
SELECT cover_id,
    CASE WHEN image_embedding IS NULL THEN 'missing' WHEN len(image_embedding) = 0 THEN 'empty'
        WHEN len(image_embedding) <> 512 THEN 'wrong_length' WHEN norm IS NULL THEN 'not_finite'
        WHEN norm = 0 THEN 'zero' ELSE 'ok' END AS status,
    len(image_embedding)::INTEGER AS n_values, norm, norm IS NOT NULL AS searchable
FROM cover_vectors LEFT JOIN (SELECT cover_id, {NORM} AS norm FROM covers) USING (cover_id)"""

DEDUP_SEARCH_CORPUS = f"""
WITH {VALID_COVERS}
SELECT min(cover_id) AS cover_id, title, first(image_url ORDER BY cover_id) AS image_url,
    count(*) AS copies, count(DISTINCT edition_key) AS editions
FROM covers GROUP BY title, vector"""

UPSERT_COVER_VECTORS = f"""
WITH {VALID_COVERS}, {EXPORTED_VECTORS},
stored AS (
    SELECT edition_key, isbn_single, cover_id, title, {NORM} AS norm FROM covers
    QUALIFY cover_id = max(cover_id) OVER (PARTITION BY edition_key, isbn_single)
),
fresh AS (
    SELECT edition_key, isbn_single, export_id, title, {NORM} AS norm
    FROM exported WHERE vector IS NOT NULL
    QUALIFY export_id = max(export_id) OVER (PARTITION BY edition_key, isbn_single)
)
SELECT edition_key, isbn_single,
    CASE WHEN cover_id IS NULL THEN 'inserted' WHEN export_id IS NULL THEN 'kept'
        ELSE 'updated' END AS action,
    cover_id, export_id, if(export_id IS NULL, stored.title, fresh.title) AS title,
    coalesce(fresh.norm, stored.norm) AS norm
FROM stored FULL JOIN fresh USING (edition_key, isbn_single)
WHERE edition_key IS NOT NULL AND isbn_single IS NOT NULL"""

PRUNE_STALE_VECTORS = f"""
WITH {CURRENT_RECORDS}
SELECT cover_id, cover_vectors.edition_key, isbn_single,
    CASE WHEN record_key IS NULL THEN 'unknown_edition'
        WHEN record_type IS DISTINCT FROM '/type/edition' THEN 'withdrawn'
        WHEN NOT coalesce(list_contains(isbns, isbn_single), false) THEN 'isbn_gone' END AS reason
FROM cover_vectors LEFT JOIN current ON record_key = cover_vectors.edition_key
WHERE reason IS NOT NULL"""

EMBED_TEXTS = f"""
WITH texts AS (SELECT cover_id, {PLAIN_DESCRIPTION} AS text FROM cover_vectors), {ENCODED_TEXTS}
SELECT cover_id, coalesce(len(regexp_extract_all(text, '[A-Za-z0-9]+')), 0)::INTEGER AS n_tokens,
    coalesce(n_known, 0)::INTEGER AS n_known, text_vector::FLOAT[] AS text_embedding
FROM texts LEFT JOIN encoded USING (text)"""

COVER_DESCRIPTION_MATCH = f"""
WITH {VALID_COVERS}, texts AS (SELECT *, {PLAIN_DESCRIPTION} AS text FROM covers), {ENCODED_TEXTS}
SELECT cover_id, edition_key, title, {COSINE} AS cos_sim, cos_sim < 0.5 AS suspect
FROM texts JOIN (SELECT text, text_vector AS query_vector FROM encoded) USING (text)"""

TAG_COVERS_WITH_SUBJECTS = f"""
WITH {COMMON_SUBJECT_QUERIES}, {SCORED_COVERS}
SELECT cover_id,
    (row_number() OVER (PARTITION BY cover_id ORDER BY cos_sim DESC, subject))::INTEGER AS rank,
    subject, cos_sim
FROM scored QUALIFY rank <= 3"""
