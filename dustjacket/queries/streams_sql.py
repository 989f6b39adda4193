"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from dustjacket.queries.shared_sql import (
    CHANGE_EDITIONS,
    DUMP_EDITIONS,
    ENCODED_TEXTS,
    SCORED_COVERS,
    SENTENCE_QUERIES,
)

STREAM_YEAR_COUNTS = f"""
WITH {DUMP_EDITIONS}
SELECT year, count(*) AS editions, count(*) FILTER (fiction) AS fiction
FROM editions WHERE english GROUP BY year"""

STREAM_SELECT_FICTION = f"""
WITH {CHANGE_EDITIONS}
SELECT change_id, record_key, revision, title, number_of_pages, year
FROM editions WHERE selected AND record_type = '/type/edition'"""

STREAM_EDITION_UPSERTS = f"""
WITH {CHANGE_EDITIONS}
SELECT record_key, change_id, revision,
    record_type IS NOT DISTINCT FROM '/type/edition' AS live, title
FROM editions WHERE record_key IS NOT NULL AND revision IS NOT NULL AND payload IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY revision DESC, change_id DESC) = 1"""

STREAM_FETCH_HEALTH = """
SELECT fetched_at::DATE AS fetch_day, hour(fetched_at)::INTEGER AS fetch_hour,
    count(*) AS responses, count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status >= 500) AS server_errors,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM cover_responses)
GROUP BY fetch_day, fetch_hour"""

STREAM_SAVED_SEARCHES = f"""
WITH {SENTENCE_QUERIES}, {SCORED_COVERS}
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY cos_sim DESC, cover_id))::INTEGER AS rank,
    cover_id, title, cos_sim
FROM (FROM scored QUALIFY cover_id = min(cover_id) OVER (PARTITION BY query_id, title, cos_sim))
QUALIFY rank <= 15"""

STREAM_SEARCH_REQUESTS = f"""
WITH texts AS (
    SELECT DISTINCT request_id, query_text AS text FROM search_requests
    WHERE coalesce(lower(search_criterion), 'text') = 'text'
),
{ENCODED_TEXTS},
queries AS (SELECT text, text_vector AS query_vector FROM encoded),
{SCORED_COVERS},
hits AS (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY sq_distance, cover_id) AS rank
    FROM scored WHERE length(title) <= 500 QUALIFY rank <= 3
)
SELECT request_id, arg_min(cover_id, rank) AS best_cover_id,
    coalesce(string_agg(title || chr(10) || chr(10), '' ORDER BY rank), '') AS titles
FROM texts LEFT JOIN hits USING (text) GROUP BY request_id"""
