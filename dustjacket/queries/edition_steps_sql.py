"""DuckDB SQL for the individual steps of the catalog jobs."""

from dustjacket.queries.shared_sql import (
    COVER_URL_OF_ISBN,
    DUMP_EDITIONS,
    PLAIN_DESCRIPTION,
)

EDITION_FIELDS = f"""
WITH {DUMP_EDITIONS}
SELECT title, isbn_10, isbn_13, publish_date, edition_key, subjects, description, genres,
    pages_text AS number_of_pages, languages
FROM editions"""

FIELDS_THROUGH_CSV = EDITION_FIELDS

PAYLOAD_MEMBERS = f"""
WITH {DUMP_EDITIONS}
SELECT record_key, member.key AS member, member.value ->> '$' AS value
FROM payloads, json_each(payload) AS member"""

GENRE_ELEMENTS = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, (generate_subscripts(genre_list, 1) - 1)::INTEGER AS position,
    unnest(genre_list) AS genre
FROM editions"""

PUBLICATION_YEARS = (
    f"WITH {DUMP_EDITIONS} SELECT edition_key, publish_date, year FROM editions"
)

PAGE_COUNTS = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, pages_text AS number_of_pages, editions.number_of_pages AS pages
FROM editions"""

PLAIN_DESCRIPTIONS = f"""
WITH {DUMP_EDITIONS} SELECT edition_key, {PLAIN_DESCRIPTION} AS description FROM editions"""

COMBINED_ISBNS = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key,
    coalesce(array_to_string([coalesce(x, '') FOR x IN listed_isbns], '|'), '') AS from_either,
    CASE WHEN both_lists THEN from_either END AS from_both
FROM editions"""

SELECTED_ISBNS = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, unnest(isbns) AS isbn_single FROM editions WHERE selected"""

COVER_URLS = f"""
WITH {DUMP_EDITIONS}
SELECT DISTINCT isbn_single, {COVER_URL_OF_ISBN} AS image_url
FROM (SELECT unnest(isbns) AS isbn_single FROM editions)"""

COVER_LISTINGS = f"""
WITH {DUMP_EDITIONS}
SELECT title, publish_date, edition_key, subjects, description, genres, number_of_pages, languages,
    isbn_single, {COVER_URL_OF_ISBN} AS image_url
FROM (SELECT *, unnest(isbns) AS isbn_single FROM editions WHERE selected)"""

ENGLISH_EDITIONS = f"""
WITH {DUMP_EDITIONS} SELECT edition_key, languages FROM editions WHERE english"""

ADULT_EDITIONS = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, subjects FROM editions WHERE NOT juvenile AND NOT children"""

FICTION_EDITIONS = f"""
WITH {DUMP_EDITIONS} SELECT edition_key, subjects FROM editions WHERE fiction"""

LONG_EDITIONS = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, number_of_pages FROM editions WHERE number_of_pages >= 100"""

RECENT_EDITIONS = (
    f"WITH {DUMP_EDITIONS} SELECT edition_key, year FROM editions WHERE year >= 2010"
)

SELECTION_SIZE = (
    f"WITH {DUMP_EDITIONS} SELECT count(*) AS count FROM editions WHERE selected"
)

SELECTION_WITH_INFERRED_TYPES = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, title, number_of_pages, year FROM editions WHERE selected"""

SUBJECT_OCCURRENCES = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, unnest(subject_list) AS subject FROM editions WHERE english"""

SUBJECT_COUNTS = (
    f"SELECT subject, count(*) AS count FROM ({SUBJECT_OCCURRENCES}) GROUP BY subject"
)

SUBJECTS_BY_FREQUENCY = f"{SUBJECT_COUNTS} ORDER BY count DESC, subject NULLS FIRST"

YEAR_COUNTS = f"""
WITH {DUMP_EDITIONS} SELECT year, count(*) AS count FROM editions WHERE english GROUP BY year"""

YEAR_PREVIEW = f"{YEAR_COUNTS} ORDER BY count DESC, year NULLS FIRST LIMIT 20"

CATALOG_PROFILE = f"""
SELECT 'year' AS dimension, year::VARCHAR AS value, count FROM ({YEAR_COUNTS})
UNION ALL
SELECT 'subject', subject, count FROM ({SUBJECT_COUNTS})"""
