"""Common table expressions (CTEs) shared by the DuckDB queries."""

# Evaluates to `json_column` if it holds a JSON object, otherwise null.
PAYLOAD = (
    "CASE WHEN json_type(TRY_CAST(json_column AS JSON)) = 'OBJECT' THEN json_column END"
)

# Requires a preceding `records` CTE; defines `editions`.
EDITIONS_OF_RECORDS = f"""
payloads AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line, {PAYLOAD} AS payload FROM records
),
fields AS (
    SELECT *, payload ->> 'key' AS edition_key, payload ->> 'title' AS title,
        payload ->> 'isbn_10' AS isbn_10, payload ->> 'isbn_13' AS isbn_13,
        payload ->> 'publish_date' AS publish_date, payload ->> 'subjects' AS subjects,
        payload ->> 'description' AS description, payload ->> 'genres' AS genres,
        payload ->> 'number_of_pages' AS pages_text, payload ->> 'languages' AS languages,
        payload ->> 'location' AS location
    FROM payloads
),
editions AS MATERIALIZED (
    SELECT *,
        TRY_CAST(regexp_extract(publish_date, '[0-9]{{4}}') AS INTEGER) AS year,
        TRY_CAST(regexp_extract(pages_text, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)
            AS number_of_pages,
        from_json(TRY_CAST(isbn_10 AS JSON), '["VARCHAR"]') AS isbn_10_list,
        from_json(TRY_CAST(isbn_13 AS JSON), '["VARCHAR"]') AS isbn_13_list,
        from_json(TRY_CAST(subjects AS JSON), '["VARCHAR"]') AS subject_list,
        from_json(TRY_CAST(genres AS JSON), '["VARCHAR"]') AS genre_list,
        coalesce(isbn_13_list, []) || coalesce(isbn_10_list, []) AS listed_isbns,
        list_filter(listed_isbns, lambda isbn: isbn <> '') AS isbns,
        isbn_13_list IS NOT NULL AND isbn_10_list IS NOT NULL AS both_lists,
        contains(languages, '/languages/eng') AS english,
        contains(lower(subjects), 'fiction') AS fiction,
        contains(lower(subjects), 'juvenile') AS juvenile,
        contains(lower(subjects), 'children') AS children,
        english AND fiction AND NOT juvenile AND NOT children AS adult_fiction,
        coalesce(adult_fiction AND number_of_pages >= 100 AND year >= 2010, false) AS selected
    FROM fields
)"""

DUMP_EDITIONS = f"records AS (FROM edition_dump), {EDITIONS_OF_RECORDS}"
CHANGE_EDITIONS = (
    f"records AS (SELECT DISTINCT * FROM edition_changes), {EDITIONS_OF_RECORDS}"
)

# Defines `versions` (dump and changes), `current` (latest per key) and `dumped` (latest in dump).
CURRENT_RECORDS = f"""
records AS (
    SELECT record_key, record_type, json_column, NULL::BIGINT AS change_id,
        TRY_CAST(regexp_extract(revision, '^[0-9]{{1,9}}$') AS INTEGER) AS revision
    FROM edition_dump
    UNION ALL
    SELECT record_key, record_type, json_column, change_id, revision FROM edition_changes
),
{EDITIONS_OF_RECORDS},
versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_key
        ORDER BY revision DESC, change_id DESC NULLS LAST, json_column DESC,
            record_type DESC NULLS LAST
    ) AS age
    FROM editions
    WHERE record_key IS NOT NULL AND revision IS NOT NULL AND payload IS NOT NULL
),
current AS (FROM versions WHERE age = 1),
dumped AS (
    FROM versions WHERE change_id IS NULL QUALIFY age = min(age) OVER (PARTITION BY record_key)
)"""

COVER_URL_OF_ISBN = (
    "'https://covers.example/b/isbn/' || nullif(isbn_single, '') || '.jpg'"
)
PLAIN_DESCRIPTION = "coalesce(TRY_CAST(description AS JSON) ->> '$.value', description)"

LATEST_RESPONSES = """
latest AS (
    FROM cover_responses
    QUALIFY row_number() OVER (
        PARTITION BY image_url ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)"""

VALID_COVERS = """
covers AS MATERIALIZED (
    SELECT *, image_embedding::DOUBLE[] AS vector
    FROM cover_vectors
    WHERE len(image_embedding) = 512
        AND len(list_filter(image_embedding, lambda x: isfinite(x))) = 512
)"""

# Parses each exported embedding string into `vector`, which is null if the string is invalid.
EXPORTED_VECTORS = """
exported AS MATERIALIZED (
    SELECT *, string_split(image_embedding_str, ',') AS numbers,
        CASE WHEN len(numbers) = 512 AND len(list_filter(numbers, lambda x:
            regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(x AS FLOAT)))) = 512
        THEN TRY_CAST(numbers AS FLOAT[])::DOUBLE[] END AS vector
    FROM embedding_export
)"""

# Requires a preceding `texts(text)` CTE; defines `encoded(text, text_vector, ...)`.
ENCODED_TEXTS = """
known_tokens AS (
    SELECT text, weights
    FROM (
        SELECT text, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word
        FROM (SELECT DISTINCT text FROM texts)
    )
    JOIN text_weights ON token = lower(word)
),
encoded AS MATERIALIZED (
    SELECT text, max(n) AS n_known, list(mean ORDER BY position)::DOUBLE[] AS text_vector
    FROM (
        SELECT text, position, count(*) AS n, (sum(weight::DOUBLE) / n)::FLOAT AS mean
        FROM (
            SELECT text, unnest(weights) AS weight, generate_subscripts(weights, 1) AS position
            FROM known_tokens
        )
        GROUP BY text, position
    )
    GROUP BY text
)"""

SENTENCE_QUERIES = f"""
texts AS (SELECT query_id, sentence AS text FROM query_sentences),
{ENCODED_TEXTS},
queries AS (SELECT query_id, text_vector AS query_vector FROM texts JOIN encoded USING (text))"""

VECTOR_QUERIES = """
queries AS MATERIALIZED (
    SELECT probe_id, query_embedding::DOUBLE[] AS query_vector
    FROM query_vectors
    WHERE len(query_embedding) = 512
        AND len(list_filter(query_embedding, lambda x: isfinite(x))) = 512
)"""

NORM = "sqrt(list_dot_product(vector, vector))"
COSINE = f"""coalesce(list_dot_product(query_vector, vector)
    / nullif(sqrt(list_dot_product(query_vector, query_vector)) * {NORM}, 0), 0)"""
SQUARED_DISTANCE = "pow(list_distance(query_vector, vector), 2)"

# Requires a preceding `queries` CTE; scores each query against every valid cover.
SCORED_COVERS = f"""
{VALID_COVERS},
scored AS MATERIALIZED (
    SELECT * EXCLUDE (query_vector, vector, image_embedding),
        {COSINE} AS cos_sim, {SQUARED_DISTANCE} AS sq_distance
    FROM queries, covers
)"""

# Defines `queries(subject, query_vector)` for subjects listed in at least 1% of dump records.
COMMON_SUBJECT_QUERIES = f"""
{DUMP_EDITIONS},
listings AS (SELECT edition_key, unnest(list_distinct(subject_list)) AS subject FROM editions),
texts AS (
    SELECT subject AS text FROM listings
    GROUP BY subject HAVING 100 * count(*) >= (SELECT count(*) FROM edition_dump)
),
{ENCODED_TEXTS},
queries AS (SELECT text AS subject, text_vector AS query_vector FROM encoded)"""
