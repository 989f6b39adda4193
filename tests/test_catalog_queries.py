"""Test catalog and export queries with no exact SQL equivalent against a Python reference."""

from collections import Counter, defaultdict

import numpy as np

from dustjacket.queries import catalog, corpus, edition_steps
from tests.comparing import assert_same_rows, collect_rows


def test_isbn_edition_groups(spark, folder, tables):
    keyed_editions = [row for row in tables.editions if row["edition_key"] is not None]
    groups = {row["edition_key"]: {row["edition_key"]} for row in keyed_editions}
    first_key_by_isbn = {}
    for row in keyed_editions:
        for isbn in row["isbns"]:
            first_key = first_key_by_isbn.setdefault(isbn, row["edition_key"])
            smaller, larger = sorted(
                [groups[row["edition_key"]], groups[first_key]], key=len
            )
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    expected = [(key, min(members), len(members)) for key, members in groups.items()]
    assert_same_rows(catalog.isbn_edition_groups(spark, folder), expected)


def test_approx_catalog_cardinalities(spark, folder, tables):
    groups = defaultdict(list, {(True, None): []})
    for row in tables.editions:
        for key in ((True, None), (False, row["year"])) if row["english"] else ():
            groups[key].append(
                ([row["title"]], row["isbns"], row["subject_list"] or [])
            )
    result = collect_rows(catalog.approx_catalog_cardinalities(spark, folder))
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for row in result:
        for index, estimate in enumerate(row[3:]):
            exact = len(
                {value for fields in groups[row[:2]] for value in fields[index]}
                - {None}
            )
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_page_quantiles(spark, folder, tables):
    pages = defaultdict(list)
    for row in tables.editions:
        if row["english"] and row["number_of_pages"] is not None:
            pages[row["year"]].append(row["number_of_pages"])
    result = collect_rows(catalog.approx_page_quantiles(spark, folder))
    assert_same_rows(
        [row[:2] for row in result], [(year, len(v)) for year, v in pages.items()]
    )
    for year, _, *estimates in result:
        values = np.array(pages[year])
        assert estimates == sorted(estimates) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def test_approx_frequent_subjects(spark, folder, tables):
    counts = Counter(
        subject for row in tables.editions for subject in row["subject_list"] or []
    )
    del counts[None]
    total = counts.total()
    result = collect_rows(catalog.approx_frequent_subjects(spark, folder))
    assert {row[0] for row in result} >= {
        name for name, n in counts.items() if n >= total / 1000
    }
    for subject, estimate, reported_total in result:
        assert reported_total == total and counts[subject] >= total / 2000
        assert abs(estimate - counts[subject]) <= total / 2000


def test_export_vectors_csv(spark, folder, tables):
    def to_bytes(values) -> bytes:
        return np.array(values, np.float32).tobytes()

    expected = [
        (*metadata, len(vector), to_bytes(vector))
        for *metadata, vector in (row.values() for row in tables.rows("cover_vectors"))
        if vector and None not in vector
    ]
    result = collect_rows(corpus.export_vectors_csv(spark, folder))
    assert_same_rows(
        [(*row[:-1], to_bytes(row[-1].split(","))) for row in result], expected
    )


def test_shard_sizes_are_balanced(spark, folder, tables):
    sizes = dict(collect_rows(edition_steps.shard_sizes(spark, folder)))
    assert set(sizes) <= set(range(500)) and sum(sizes.values()) == len(tables.editions)
    assert (
        max(sizes.values(), default=0)
        - min(sizes.get(shard, 0) for shard in range(500))
        <= 1
    )
