"""DuckDB SQL for the only cover query that does not decode images."""

from dustjacket.queries.shared_sql import (
    COVER_URL_OF_ISBN,
    DUMP_EDITIONS,
    LATEST_RESPONSES,
)

FETCH_COVERS = f"""
WITH {DUMP_EDITIONS}, {LATEST_RESPONSES},
urls AS (
    SELECT {COVER_URL_OF_ISBN} AS image_url, count(*) AS listings
    FROM (SELECT unnest(isbns) AS isbn_single FROM editions WHERE selected)
    GROUP BY image_url
)
SELECT image_url, listings, http_status, octet_length(body) AS n_bytes, sha256(body) AS body_sha256,
    CASE WHEN body IS NULL THEN 'no_answer' END AS error
FROM urls LEFT JOIN latest USING (image_url)"""
