"""Test the queries that decode images against a Python reference."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from dustjacket.plans.covers import COVER_COLUMNS
from dustjacket.queries import corpus, covers, search, streams, vector_steps
from dustjacket.queries.shared_sql import CURRENT_RECORDS, PLAIN_DESCRIPTION
from tests.brute_force import (
    cosine,
    is_valid,
    rank_and_deduplicate,
    classify_cover,
    pixels_of,
)
from tests.comparing import assert_same_rows
from tests.made_up_tables import url_of

FLOAT32_TOLERANCE = 1e-6


def test_decode_cover_images(spark, folder, tables):
    expected = set()
    for row in tables.responses:
        pixels = pixels_of(row["body"])
        stats = (
            [None] * 5
            if pixels is None
            else [*pixels.shape[1::-1], *pixels.mean(axis=(0, 1))]
        )
        expected.add((row["response_id"], classify_cover(row["body"]), *stats))
    assert_same_rows(covers.decode_cover_images(spark, folder), expected)


def test_current_rasters_and_usable_images(spark, folder, tables):
    rasters = [
        (url, *pixels.shape[1::-1], pixels.astype(np.uint8).tobytes())
        for url in tables.latest
        if (pixels := pixels_of(tables.body_at(url))) is not None
    ]
    assert_same_rows(vector_steps.current_rasters(spark, folder), rasters)
    usable = [raster[:3] for raster in rasters if raster[1:3] != (1, 1)]
    assert_same_rows(vector_steps.usable_images(spark, folder), usable)


def test_embed_images(spark, folder, tables):
    expected = [
        (url, row["response_id"], vector)
        for url, row in tables.latest.items()
        if (vector := tables.vector_at(url)) is not None
    ]
    assert_same_rows(covers.embed_images(spark, folder), expected, FLOAT32_TOLERANCE)


def test_stream_embed_covers(spark, folder, tables):
    latest = {
        row["image_url"]: (
            row["image_url"],
            row["response_id"],
            tables.image_vector(row["body"]),
        )
        for row in tables.responses
        if classify_cover(row["body"]) == "usable"
    }
    assert_same_rows(
        streams.stream_embed_covers(spark, folder), latest.values(), FLOAT32_TOLERANCE
    )


def embedded_listings(tables, require_both: bool = True) -> list[dict]:
    return [
        {**edition, "isbn_single": isbn, "image_url": url_of(isbn), "vector": vector}
        for edition in tables.selected
        for isbn in edition["isbns"]
        if edition["both_lists"] or not require_both
        if (vector := tables.vector_at(url_of(isbn))) is not None
    ]


@pytest.mark.parametrize(
    "query",
    [covers.embed_covers, covers.embed_covers_either_list, covers.fetch_embed_export],
)
def test_exported_covers(spark, folder, tables, query):
    listings = embedded_listings(
        tables, require_both=query is not covers.embed_covers_either_list
    )
    expected = [[row[name] for name in (*COVER_COLUMNS, "vector")] for row in listings]
    assert_same_rows(
        query(spark, folder).drop("export_id"), expected, FLOAT32_TOLERANCE
    )


def test_update_corpus_from_changes(spark, folder, tables):
    def build_corpus_entries(cte_name: str) -> dict:
        selection_sql = (
            f"SELECT *, {PLAIN_DESCRIPTION} AS text FROM {cte_name} WHERE selected"
        )
        return {
            (row["record_key"], isbn): (row["title"], row["text"], vector)
            for row in tables.sql(f"WITH {CURRENT_RECORDS} {selection_sql}")
            for isbn in row["isbns"]
            if row["record_type"] == "/type/edition"
            if (vector := tables.vector_at(url_of(isbn))) is not None
        }

    old = build_corpus_entries("dumped")
    new = build_corpus_entries("current")
    expected = [(*key, "removed", None, None, None) for key in old.keys() - new.keys()]
    for key, entry in new.items():
        action = (
            "added"
            if key not in old
            else "kept" if entry[:2] == old[key][:2] else "updated"
        )
        expected.append((*key, action, *entry))
    assert_same_rows(
        corpus.update_corpus_from_changes(spark, folder), expected, FLOAT32_TOLERANCE
    )


def test_dump_to_search(spark, folder, tables):
    columns = ("edition_key", "isbn_single", "title")
    candidates = sorted(
        embedded_listings(tables),
        key=lambda row: [(row[c] is not None, row[c]) for c in columns],
    )
    expected = [
        (query_id, rank, *(row[name] for name in columns), score)
        for query_id, query in tables.sentences.items()
        for rank, (row, score) in enumerate(
            rank_and_deduplicate(query, candidates)[1:16], start=1
        )
    ]
    assert_same_rows(search.dump_to_search(spark, folder), expected, FLOAT32_TOLERANCE)


def test_resume_cover_embedding(spark, folder, tables):
    urls = {url_of(isbn) for edition in tables.selected for isbn in edition["isbns"]}
    expected = [
        (
            url,
            classify_cover(tables.body_at(url)).replace("usable", "embedded"),
            tables.vector_at(url),
        )
        for url in urls
    ]
    result_df = covers.resume_cover_embedding(spark, folder)
    assert_same_rows(result_df.drop("run_number"), expected, FLOAT32_TOLERANCE)
    assert {row.run_number for row in result_df.collect()} == (
        {1, 2} if urls else set()
    )


def test_sql_cover_functions(spark, folder, tables):
    isbns = {isbn for edition in tables.selected for isbn in edition["listed_isbns"]}
    vectors = {isbn: tables.vector_at(url_of(isbn)) for isbn in isbns}
    expected = [
        (isbn, url_of(isbn), [] if v is None else v) for isbn, v in vectors.items()
    ]
    assert_same_rows(
        covers.sql_cover_functions(spark, folder), expected, FLOAT32_TOLERANCE
    )


def test_corpus_isbns_in_sql(spark, folder, tables):
    expected = [
        (isbn, url_of(isbn), 0 if tables.vector_at(url_of(isbn)) is None else 512)
        for isbn in {row["isbn_single"] for row in tables.rows("cover_vectors")}
    ]
    assert_same_rows(vector_steps.corpus_isbns_in_sql(spark, folder), expected)


def test_cover_coverage_by_year(spark, folder, tables):
    status_counts = defaultdict(Counter)
    for edition in tables.selected:
        has_cover = any(
            tables.vector_at(url_of(isbn)) is not None for isbn in edition["isbns"]
        )
        status_conditions = [
            not edition["isbns"],
            not has_cover,
            not edition["both_lists"],
            True,
        ]
        status_counts[edition["year"]][status_conditions.index(True)] += 1
    expected = [
        (year, n.total(), *(n[i] for i in range(4)))
        for year, n in status_counts.items()
    ]
    assert_same_rows(covers.cover_coverage_by_year(spark, folder), expected)


def test_embedding_backlog(spark, folder, tables):
    def get_backlog_state(url):
        if url not in tables.latest:
            return "unfetched"
        if tables.vector_at(url) is not None:
            return "ready"
        status = tables.latest[url]["http_status"]
        return "retry" if status in (None, 429) or status >= 500 else "no_cover"

    selected_keys = {
        (row["edition_key"], isbn) for row in tables.selected for isbn in row["isbns"]
    }
    embedded_keys = {(row["edition_key"], row["isbn_single"]) for row in tables.covers}
    expected = [
        (key, isbn, url_of(isbn), get_backlog_state(url_of(isbn)))
        for key, isbn in selected_keys - embedded_keys
        if key is not None
    ]
    assert_same_rows(covers.embedding_backlog(spark, folder), expected)


def test_stock_cover_images(spark, folder, tables):
    titles_by_body = defaultdict(set)
    urls_by_body = defaultdict(set)
    for edition in tables.editions:
        for url in map(url_of, edition["isbns"]):
            titles_by_body[tables.body_at(url)] |= {edition["title"]} - {None}
            urls_by_body[tables.body_at(url)].add(url)
    expected = [
        (sha256(body).hexdigest(), len(titles_by_body[body]), len(urls), min(urls))
        + pixels_of(body).shape[1::-1]
        for body, urls in urls_by_body.items()
        if classify_cover(body) == "usable" and len(titles_by_body[body]) >= 3
    ]
    assert_same_rows(covers.stock_cover_images(spark, folder), expected)


def test_reembed_corpus(spark, folder, tables):
    expected = []
    for row in tables.rows("cover_vectors"):
        old = row["image_embedding"]
        new = tables.vector_at(row["image_url"])
        if new is None:
            expected.append((row["cover_id"], "no_picture", None, None))
        else:
            similarity = cosine(old, new) if is_valid(old) else None
            expected.append(
                (row["cover_id"], "replaced", np.linalg.norm(new), similarity)
            )
    assert_same_rows(corpus.reembed_corpus(spark, folder), expected, FLOAT32_TOLERANCE)


def test_search_by_image(spark, folder, tables):
    columns = ("cover_id", "title", "description", "image_url")
    expected = [
        (image["query_url"], rank, *(row[name] for name in columns), score)
        for image in tables.rows("query_images")
        if (query := tables.image_vector(image["body"])) is not None
        for rank, (row, score) in enumerate(
            rank_and_deduplicate(query, tables.covers)[1:5], start=1
        )
    ]
    assert_same_rows(search.search_by_image(spark, folder), expected, FLOAT32_TOLERANCE)


def test_store_search_results(spark, folder, tables):
    queries = {
        ("text", row["query_text"]): tables.text_vector(row["query_text"])
        for row in tables.rows("search_requests")
        if row["search_criterion"] is None or row["search_criterion"].lower() == "text"
    }
    for row in tables.rows("query_images"):
        queries["image", row["query_url"]] = tables.image_vector(row["body"])
    columns = ("cover_id", "title", "description", "image_url")
    expected = [
        (*key, rank, *(row[name] for name in columns), score)
        for key, query in queries.items()
        if query is not None
        for rank, (row, score) in enumerate(
            rank_and_deduplicate(query, tables.covers)[1:16], start=1
        )
    ]
    assert_same_rows(
        search.store_search_results(spark, folder), expected, FLOAT32_TOLERANCE
    )


def test_answer_search_requests(spark, folder, tables):
    bodies = {row["query_url"]: row["body"] for row in tables.rows("query_images")}
    expected = set()
    for request in tables.rows("search_requests"):
        criterion = request["search_criterion"]
        text = request["query_text"]
        k = request["top_k"]
        is_text = criterion is None or criterion.lower() == "text"
        query = (
            tables.text_vector(text)
            if is_text
            else tables.image_vector(bodies.get(text))
        )
        if query is not None:
            hits = rank_and_deduplicate(query, tables.covers)[1:][
                : 4 if k is None else max(k, 0)
            ]
            for rank, (row, score) in enumerate(hits, start=1):
                metadata = (row["cover_id"], row["title"], row["image_url"])
                expected.add((request["request_id"], rank, *metadata, score))
    assert_same_rows(
        search.answer_search_requests(spark, folder), expected, FLOAT32_TOLERANCE
    )
