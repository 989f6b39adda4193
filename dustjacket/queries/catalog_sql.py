"""DuckDB SQL equivalents of the catalog queries."""

from dustjacket.queries.shared_sql import (
    COVER_URL_OF_ISBN,
    CURRENT_RECORDS,
    DUMP_EDITIONS,
    PLAIN_DESCRIPTION,
)

_REVISION = "TRY_CAST(regexp_extract(revision, '^[0-9]{1,9}$') AS INTEGER)"
_DATE = """CASE WHEN last_modified NOT LIKE '0000%' THEN
    TRY_CAST(regexp_extract(last_modified, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T|$)', 1) AS DATE) END"""

SCAN_DUMP = f"""
SELECT nullif(record_type, '') AS record_type, nullif(record_key, '') AS record_key,
    {_REVISION} AS revision, {_DATE} AS last_modified, nullif(json_column, '') AS json_column
FROM edition_dump"""

VALIDATE_DUMP = f"""
WITH {DUMP_EDITIONS}
SELECT record_type, record_key, revision, last_modified, json_column,
    CASE WHEN coalesce(record_key, '') = '' THEN 'no_key'
        WHEN {_REVISION} IS NULL THEN 'bad_revision'
        WHEN {_DATE} IS NULL THEN 'bad_date'
        WHEN payload IS NULL THEN 'bad_payload'
        WHEN edition_key IS DISTINCT FROM record_key THEN 'key_mismatch'
        WHEN record_type IS DISTINCT FROM '/type/edition' THEN 'not_edition' END AS reason
FROM editions WHERE reason IS NOT NULL"""

BUILD_EDITION_TABLE = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, title, isbn_10_list AS isbn_10, isbn_13_list AS isbn_13, publish_date, year,
    subject_list AS subjects, {PLAIN_DESCRIPTION} AS description, genre_list AS genres,
    number_of_pages, languages
FROM editions"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {DUMP_EDITIONS}
SELECT member.key AS member,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS shape,
    count(*) AS records, count(*) / (SELECT count(payload) FROM payloads) AS share
FROM payloads, json_each(payload) AS member
GROUP BY 1, 2"""

MERGE_EDITION_CHANGES = f"""
WITH {CURRENT_RECORDS}
SELECT record_key, revision,
    CASE WHEN change_id IS NULL THEN 'kept'
        WHEN record_key IN (SELECT record_key FROM dumped) THEN 'updated'
        ELSE 'inserted' END AS action,
    json_column
FROM current WHERE record_type = '/type/edition'"""

RESOLVE_REDIRECTS = f"""
WITH RECURSIVE {CURRENT_RECORDS},
redirects AS (SELECT record_key, location FROM current WHERE record_type = '/type/redirect'),
walks AS (
    SELECT record_key AS start, location AS target, [record_key] AS visited FROM redirects
    UNION ALL
    SELECT start, location, list_append(visited, record_key)
    FROM walks JOIN redirects ON record_key = target
    WHERE NOT list_contains(visited, record_key)
),
ends AS (
    SELECT start, target, len(visited) AS hops,
        CASE WHEN record_key IS NULL THEN 'missing'
            WHEN record_type = '/type/redirect' THEN 'cycle'
            WHEN record_type = '/type/edition' THEN 'edition'
            ELSE 'withdrawn' END AS outcome
    FROM walks LEFT JOIN current ON record_key = target
    QUALIFY hops = max(hops) OVER (PARTITION BY start)
)
SELECT start AS record_key, outcome,
    CASE WHEN outcome IN ('edition', 'withdrawn') THEN target END AS target_key,
    CASE WHEN outcome IN ('edition', 'withdrawn') THEN hops::INTEGER END AS hops,
    (SELECT count(*) FROM cover_vectors WHERE edition_key = start) AS covers
FROM ends"""

PROFILE_CATALOG_YEARS = f"""
WITH {DUMP_EDITIONS}
SELECT year, count(*) AS count FROM editions WHERE english GROUP BY year"""

PROFILE_CATALOG_SUBJECTS = f"""
WITH {DUMP_EDITIONS}
SELECT subject, count(*) AS count, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM (SELECT unnest(subject_list) AS subject FROM editions WHERE english)
GROUP BY subject"""

TOP_SUBJECTS_BY_YEAR = f"""
WITH {DUMP_EDITIONS},
listings AS (
    SELECT year, count(*) OVER (PARTITION BY year) AS total,
        unnest(list_distinct(subject_list)) AS subject
    FROM editions WHERE english AND year IS NOT NULL
)
SELECT year,
    (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, subject))::INTEGER AS rank,
    subject, count(*) AS editions, count(*) / total AS share
FROM listings GROUP BY year, total, subject QUALIFY rank <= 10"""

LANGUAGE_YEAR_PROFILE = f"""
WITH {DUMP_EDITIONS},
coded AS (
    SELECT *, list_distinct(regexp_extract_all(languages, '/languages/([A-Za-z]+)', 1)) AS codes
    FROM editions
)
SELECT language, grouping(year) = 1 AS is_total, year, count(*) AS editions,
    count(*) FILTER (fiction) AS fiction
FROM (SELECT year, fiction, unnest(if(len(codes) > 0, codes, ['?'])) AS language FROM coded)
GROUP BY GROUPING SETS ((language, year), (language))"""

SUBJECT_PAIRS = f"""
WITH {DUMP_EDITIONS},
listings AS (
    SELECT *, count(*) OVER (PARTITION BY subject) AS support
    FROM (SELECT line, unnest(list_distinct(subject_list)) AS subject FROM editions WHERE english)
)
SELECT a.subject AS subject_a, b.subject AS subject_b, count(*) AS together,
    count(*) * (SELECT count(DISTINCT line) FROM listings) / (a.support * b.support) AS lift
FROM listings a JOIN listings b ON a.line = b.line AND a.subject < b.subject
GROUP BY a.subject, b.subject, a.support, b.support HAVING count(*) >= 3"""

SELECT_RECENT_FICTION = f"""
WITH {DUMP_EDITIONS}
SELECT title, isbn_10, isbn_13, publish_date, edition_key, subjects, description, genres,
    number_of_pages, languages, year
FROM editions WHERE selected"""

SELECTION_FUNNEL = f"""
WITH {DUMP_EDITIONS},
verdicts AS (
    SELECT list_transform(
        [true, english, NOT juvenile, NOT children, fiction, number_of_pages >= 100, year >= 2010],
        lambda verdict: coalesce(verdict, false)
    ) AS passed
    FROM editions
)
SELECT stage, test_name,
    count(*) FILTER (list_bool_and(passed[:stage + 1])) AS remaining,
    count(*) FILTER (passed[stage + 1]) AS alone
FROM (VALUES (0, 'all'), (1, 'english'), (2, 'not_juvenile'), (3, 'not_children'),
    (4, 'fiction'), (5, 'min_pages'), (6, 'min_year')) AS tests(stage, test_name)
LEFT JOIN verdicts ON true
GROUP BY stage, test_name"""

SUBJECT_FILTER_AUDIT = f"""
WITH {DUMP_EDITIONS},
triggers AS (
    SELECT term, subject, count(*) OVER (PARTITION BY line, term) AS causes
    FROM (SELECT line, unnest(list_distinct(subject_list)) AS subject FROM editions WHERE english)
    JOIN (VALUES ('fiction'), ('juvenile'), ('children')) AS terms(term)
        ON contains(lower(subject), term)
)
SELECT term, subject,
    regexp_matches(lower(subject), '(^|[^a-z])' || term || '($|[^a-z])') AS whole_word,
    count(*) AS editions, count(*) FILTER (causes = 1) AS sole_cause
FROM triggers GROUP BY term, subject"""

SELECTION_THRESHOLD_GRID = f"""
WITH {DUMP_EDITIONS},
listings AS (
    SELECT line, number_of_pages, year, unnest(list_append(isbns, NULL)) AS isbn
    FROM editions WHERE adult_fiction
),
grid AS (
    FROM unnest([1, 50, 100, 200, 400]) AS p(min_pages),
        unnest([1900, 1990, 2000, 2010, 2020]) AS y(min_year)
)
SELECT min_pages, min_year, count(DISTINCT line) AS editions, count(DISTINCT isbn) AS downloads
FROM grid LEFT JOIN listings ON number_of_pages >= min_pages AND year >= min_year
GROUP BY min_pages, min_year"""

REFRESH_SELECTION = f"""
WITH {CURRENT_RECORDS},
compared AS (
    SELECT record_key, dumped.revision AS old_revision, current.revision AS new_revision,
        current.title,
        coalesce(dumped.selected AND dumped.record_type = '/type/edition', false) AS was,
        coalesce(current.selected AND current.record_type = '/type/edition', false) AS is_now,
        [dumped.title, dumped.isbn_13, dumped.isbn_10]
            IS DISTINCT FROM [current.title, current.isbn_13, current.isbn_10] AS differs
    FROM current LEFT JOIN dumped USING (record_key)
)
SELECT record_key,
    CASE WHEN is_now AND NOT was THEN 'entered' WHEN was AND NOT is_now THEN 'left'
        WHEN was AND differs THEN 'changed' END AS movement,
    old_revision, new_revision, title
FROM compared WHERE movement IS NOT NULL"""

LIST_EDITION_ISBNS = f"""
WITH {DUMP_EDITIONS}
SELECT edition_key, position::INTEGER AS position, isbn_single, {COVER_URL_OF_ISBN} AS image_url,
    both_lists
FROM (
    SELECT edition_key, both_lists, unnest(listed_isbns) AS isbn_single,
        generate_subscripts(listed_isbns, 1) AS position
    FROM editions
)"""

AUDIT_ISBNS = f"""
WITH {DUMP_EDITIONS},
counted AS (
    SELECT isbn_single, count(*) AS listings, count(DISTINCT edition_key) AS editions
    FROM (SELECT edition_key, unnest(isbns) AS isbn_single FROM editions)
    GROUP BY isbn_single
),
digits AS (
    SELECT *, regexp_replace(isbn_single, '[- ]', '', 'g') AS bare,
        regexp_full_match(bare, '[0-9]{{9}}[0-9Xx]') AS short,
        regexp_full_match(bare, '[0-9]{{13}}') AS long,
        if(short, '978' || bare[:9], bare[:12]) AS stem
    FROM counted
),
checked AS (
    SELECT *,
        list_sum([(11 - i) * coalesce(TRY_CAST(bare[i] AS INTEGER), 10) FOR i IN range(1, 11)])
            AS short_sum,
        stem || (1000 - list_sum(
            [if(i % 2 = 1, 1, 3) * TRY_CAST(stem[i] AS INTEGER) FOR i IN range(1, 13)]
        )) % 10 AS completed
    FROM digits
)
SELECT isbn_single,
    CASE WHEN (short AND short_sum % 11 = 0) OR (long AND completed = bare) THEN 'valid'
        WHEN short OR long THEN 'bad_check' ELSE 'bad_form' END AS status,
    CASE WHEN status = 'valid' THEN completed END AS canonical, listings, editions
FROM checked"""
