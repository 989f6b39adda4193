"""Tests for tie-breaking, ordering and number formats, with synthetic rows and literal results."""

import json
from datetime import datetime

import numpy as np
import pytest

from dustjacket.functions.isbn import COVER_URL
from dustjacket.functions.json_text import json_list
from dustjacket.operators.editions import with_fields
from dustjacket.operators.image_encoder import GridImageEncoder
from dustjacket.plans import catalog, corpus, covers, selection
from dustjacket.plans.live_corpus import LiveCorpus
from dustjacket.queries import edition_steps
from dustjacket.sources.cover_service import ResponseLog
from dustjacket.sources.stored import StoredTable
from dustjacket.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, collect_rows
from tests.picture_files import png

EDITION = "/type/edition"
DELETE = "/type/delete"
REDIRECT = "/type/redirect"
# Synthetic test images. ENCODER embeds them as [-24.0] and [24.0], respectively.
DARK, LIGHT = (png(np.full((4, 4, 3), intensity)) for intensity in (0, 255))
ENCODER = GridImageEncoder(np.ones((48, 1)))


def make_novel_payload(title: str = '"T"', pages: str = "200") -> str:
    """Build the JSON payload for a recent English novel. Arguments are raw JSON text."""
    return (
        f'{{"title": {title}, "languages": [{{"key": "/languages/eng"}}], '
        f'"subjects": ["Fiction"], "publish_date": "2015", "number_of_pages": {pages} }}'
    )


def make_novel_payload_with_isbns(*isbns: str | None, title: str | None = "T") -> str:
    return json.dumps(
        json.loads(make_novel_payload())
        | {"title": title, "isbn_13": isbns, "isbn_10": []}
    )


def table(spark, table_name: str, columns: str, rows: list[tuple]):
    return spark.createDataFrame(
        [dict(zip(columns.split(), row)) for row in rows], SCHEMAS[table_name]
    )


def make_dump_df(spark, *rows):
    return table(
        spark, "edition_dump", "record_key revision record_type json_column", rows
    )


def make_changes_df(spark, *rows):
    columns = "change_id record_key revision record_type json_column"
    return table(spark, "edition_changes", columns, rows)


def make_response_log(spark, *rows):
    """Build a response log from ``(response_id, isbn, body)`` rows with a fixed fetch time."""
    response_rows = [
        (response_id, isbn and COVER_URL.format(isbn=isbn), datetime(2024, 6, 1), body)
        for response_id, isbn, body in rows
    ]
    columns = "response_id image_url fetched_at body"
    return ResponseLog(table(spark, "cover_responses", columns, response_rows))


def test_numbers_are_parsed_from_original_json_text(spark):
    expected_pages = {
        "1e2": None,
        "12345678.5": 12345678,
        "0.0005": 0,
        "100.0": 100,
        "-0": 0,
    }
    dump_df = make_dump_df(
        spark,
        *(
            ("k", "1", EDITION, make_novel_payload(text, text))
            for text in [*expected_pages, "320.50"]
        ),
    )
    typed_df = catalog.parse_typed_editions(dump_df).select("title", "number_of_pages")
    assert_same_rows(typed_df, [*expected_pages.items(), ("320.50", 320)])
    selected_df = selection.selection(dump_df).select("number_of_pages")
    assert_same_rows(selected_df, [(12345678,), (100,), (320,)])


@pytest.mark.parametrize(
    ("title", "field", "elements"),
    [
        (
            '[1.50, {"a": -2E+3}, 7]',
            '[1.50,{"a":-2E+3},7]',
            ["1.50", '{"a":-2E+3}', "7"],
        ),
        (r'["\" 1.50, \\", 2.50]', r'["\" 1.50, \\",2.50]', ['" 1.50, \\', "2.50"]),
        ('"costs 1.50, really"', "costs 1.50, really", None),
        (
            json.dumps(["x", 1] * 20_000 + [1e-07]),
            None,
            ["x", "1"] * 20_000 + ["1e-07"],
        ),
    ],
    ids=["nested", "escapes", "inside a string", "long"],
)
def test_nested_numbers_preserve_original_format(spark, title, field, elements):
    parsed_df = with_fields(
        make_dump_df(spark, ("k", "1", EDITION, make_novel_payload(title))), "title"
    )
    expected = (field or title.replace(" ", ""), elements)
    assert collect_rows(
        parsed_df.select("title", json_list("title").alias("list"))
    ) == [expected]


def test_malformed_numbers_invalidate_payload(spark):
    malformed_numbers = [
        "01.5",
        "1.",
        "1.e2",
        "1.5e",
        "1.5.5",
        "--1.5",
        "+1.5",
        "1.5 2.5",
    ]
    dump_df = make_dump_df(
        spark,
        *(
            ("k", "1", EDITION, make_novel_payload(text, "1.5"))
            for text in malformed_numbers
        ),
    )
    assert with_fields(dump_df).filter("well_formed").isEmpty()


def test_merge_keeps_latest_revision_and_breaks_ties(spark, tmp_path):
    payload_a, payload_b = '{"v": "a"}', '{"v": "b"}'
    store = catalog.EditionStore(spark, str(tmp_path))
    keys = ("rivals", "level", "older", "deleted")
    store.load_dump(
        make_dump_df(
            spark,
            ("rivals", "2", EDITION, payload_b),
            *((key, "2", EDITION, payload_a) for key in keys),
        )
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    store.merge_changes(
        make_changes_df(
            spark,
            (1, "level", 2, EDITION, "{}"),
            (2, "older", 1, EDITION, payload_b),
            (3, "deleted", 3, DELETE, payload_b),
            (5, "new", 1, EDITION, payload_a),
            (4, "new", 1, EDITION, payload_b),
        )
    )
    expected = [
        ("rivals", 2, "kept", payload_b),
        ("level", 2, "updated", "{}"),
        ("older", 2, "kept", payload_a),
        ("new", 1, "inserted", payload_a),
    ]
    assert_same_rows(catalog.EditionStore(spark, str(tmp_path)).editions(), expected)
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )
    new_files = set(tmp_path.rglob("*.parquet")) - set(initial_mtimes)
    assert spark.read.parquet(*map(str, new_files)).count() == 4


def test_diff_selection_reports_added_removed_and_changed_editions(spark):
    keys = ("retitled", "longer", "shortened", "late", "untouched")
    dump_df = make_dump_df(
        spark, *((key, "2", EDITION, make_novel_payload()) for key in keys)
    )
    changes_df = make_changes_df(
        spark,
        (2, "retitled", 2, EDITION, make_novel_payload('"Second"')),
        (1, "retitled", 2, EDITION, make_novel_payload('"Zeroth"')),
        (3, "longer", 3, EDITION, make_novel_payload(pages="300")),
        (4, "shortened", 3, EDITION, make_novel_payload(pages="99")),
        (5, "late", 1, DELETE, "{}"),
        (6, "new", 1, EDITION, make_novel_payload()),
    )
    expected = [
        ("retitled", "changed", 2, 2, "Second"),
        ("shortened", "left", 2, 3, "T"),
        ("new", "entered", None, 1, "T"),
    ]
    assert_same_rows(selection.diff_selection(dump_df, changes_df), expected)


def test_corpus_update_applies_inserts_updates_and_deletes(spark, tmp_path):
    dump_df = make_dump_df(
        spark,
        *[("kept", "1", EDITION, make_novel_payload_with_isbns("a", "a", None, ""))]
        * 2,
        ("untitled", "1", EDITION, make_novel_payload_with_isbns("a")),
        ("deleted", "1", EDITION, make_novel_payload_with_isbns("a", "b")),
        (None, "1", EDITION, make_novel_payload_with_isbns("a")),
    )
    changes_df = make_changes_df(
        spark,
        (1, "untitled", 2, EDITION, make_novel_payload_with_isbns("a", title=None)),
        (2, "deleted", 2, DELETE, "{}"),
        *[
            (
                3,
                "new",
                1,
                EDITION,
                make_novel_payload_with_isbns("b", "c", "c", "failed", "unfetched"),
            )
        ]
        * 2,
        (4, None, 1, EDITION, make_novel_payload_with_isbns("c")),
    )
    live_corpus = LiveCorpus(spark, str(tmp_path))
    live_corpus.build(
        dump_df,
        make_response_log(spark, (1, "a", DARK), (1, "a", DARK), (2, "b", DARK)),
        ENCODER,
    )
    assert live_corpus.rows().count() == 4

    new_responses = [
        (3, "b", LIGHT),
        (4, "c", DARK),
        (5, "c", LIGHT),
        (5, "c", LIGHT),
        (6, None, DARK),
    ]
    response_log = make_response_log(
        spark, *new_responses, (7, "failed", DARK), (8, "failed", None)
    )
    assert_same_rows(
        live_corpus.update(dump_df, changes_df, response_log, ENCODER),
        [
            ("untitled", "a", "updated"),
            ("deleted", "a", "removed"),
            ("deleted", "b", "removed"),
            ("new", "b", "added"),
            ("new", "c", "added"),
        ],
    )
    assert_same_rows(
        live_corpus.rows().select(
            "record_key", "isbn_single", "title", "image_embedding"
        ),
        [
            ("kept", "a", "T", [-24.0]),
            ("untitled", "a", None, [-24.0]),
            ("new", "b", "T", [-24.0]),
            ("new", "c", "T", [24.0]),
        ],
    )


@pytest.mark.parametrize(
    "repeats", [[], [(2, "a", LIGHT), (1, "a", DARK), (0, "failed", DARK)]]
)
def test_each_url_is_embedded_once_and_exported_per_occurrence(
    spark, tmp_path, repeats
):
    def make_editions_df(*isbns):
        payload = make_novel_payload_with_isbns(*isbns, title=None)
        return selection.selection(
            make_dump_df(spark, *[(None, "1", EDITION, payload)] * 2)
        )

    def run_embedding(editions_df):
        return covers.embed_in_chunks(
            editions_df, response_log, ENCODER, StoredTable(spark, str(tmp_path)), 1
        )

    response_log = make_response_log(
        spark, (2, "a", LIGHT), (3, "failed", None), (4, None, DARK), *repeats
    )
    editions_df = make_editions_df("a", "a", None, "", "failed", "unfetched")
    assert run_embedding(make_editions_df()).isEmpty()
    with pytest.raises(ValueError, match="^2 cover URLs"):
        covers.join_stored_embeddings(editions_df, run_embedding(make_editions_df("a")))
    embeddings_df = run_embedding(editions_df)
    expected = {"a": ("embedded", [24.0], 1)}
    expected |= dict.fromkeys(["failed", "unfetched"], ("no_body", None, 2))
    assert_same_rows(
        embeddings_df,
        [(COVER_URL.format(isbn=isbn), *expected[isbn]) for isbn in expected],
    )
    exported_df = covers.join_stored_embeddings(editions_df, embeddings_df)
    assert_same_rows(
        exported_df.select("title", "image_embedding"), [(None, [24.0])] * 4
    )
    assert exported_df.select("export_id").distinct().count() == 4


def test_resolve_redirects_returns_final_target_and_outcome(spark):
    def make_redirect_payload(target: str) -> str:
        return json.dumps({"location": target})

    redirects = {
        "a": "b",
        "b": "gone",
        "c": "gone",
        "x": "y",
        "y": "x",
        "lost": "nowhere",
    }
    terminal_rows = [("book", "1", EDITION, "{}"), ("gone", "1", DELETE, "{}")]
    dump_df = make_dump_df(
        spark,
        *terminal_rows,
        *(
            (key, "1", REDIRECT, make_redirect_payload(target))
            for key, target in redirects.items()
        ),
    )
    covers_df = table(
        spark, "cover_vectors", "cover_id edition_key", [(1, "a"), (2, "a")]
    )
    expected = [
        ("a", "edition", "book", 2, 2),
        ("b", "edition", "book", 1, 0),
        ("c", "withdrawn", "gone", 1, 0),
        ("x", "cycle", None, None, 0),
        ("y", "cycle", None, None, 0),
        ("lost", "missing", None, None, 0),
    ]
    changes_df = make_changes_df(
        spark, (1, "b", 1, REDIRECT, make_redirect_payload("book"))
    )
    assert_same_rows(
        catalog.resolve_redirects(dump_df, changes_df, covers_df), expected
    )


def test_upsert_keeps_latest_valid_vector(spark, tmp_path):
    vector = [1.0] * 512
    vector_str = ",".join(["2"] * 512)
    corpus_rows = [
        (1, "a", "first", vector),
        (2, "a", "second", vector),
        (3, "a", "short", [1.0]),
    ]
    corpus_rows += [(4, "b", "stays", vector)]
    export_rows = [
        (8, "a", "later", vector_str),
        (7, "a", "earlier", vector_str),
        (9, "b", "torn", "2,"),
    ]
    export_rows += [(6, "c", None, vector_str)]

    def make_df_with_isbn(table_name: str, columns: str, rows: list[tuple]):
        return table(
            spark, table_name, f"{columns} isbn_single", [(*row, "1") for row in rows]
        )

    store = corpus.CoverVectorStore(spark, str(tmp_path))
    columns = "cover_id edition_key title image_embedding"
    store.merge_corpus(make_df_with_isbn("cover_vectors", columns, corpus_rows))
    columns = "export_id edition_key title image_embedding_str"
    store.merge_export(make_df_with_isbn("embedding_export", columns, export_rows))
    expected = [
        ("a", "updated", 2, 8, "later"),
        ("b", "kept", 4, None, "stays"),
        ("c", "inserted", None, 6, None),
    ]
    output_columns = ("edition_key", "action", "cover_id", "export_id", "title")
    assert_same_rows(
        corpus.CoverVectorStore(spark, str(tmp_path)).vectors().select(*output_columns),
        expected,
    )


def test_subjects_are_sorted_by_count_then_name(spark, sample_tables):
    rows = collect_rows(edition_steps.subjects_by_frequency(spark, sample_tables))
    assert len(rows) > 20
    assert rows == sorted(rows, key=lambda row: (-row[1], row[0] is not None, row[0]))
