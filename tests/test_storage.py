"""Tests for dump files, CSV, stored tables and scratch space, using synthetic edge-case strings."""

import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from dustjacket.plans.corpus import export_corpus
from dustjacket.sources.csv_files import read_csv, write_csv
from dustjacket.sources.dump_files import DUMP_COLUMNS, read_dump, write_dump
from dustjacket.sources.folders import NewFolder
from dustjacket.sources.quarantine import write_with_quarantine
from dustjacket.sources.scratch import materialize, scratch_path
from dustjacket.sources.stored import StoredTable
from dustjacket.sources.tables import SCHEMAS
from dustjacket.sources.vector_files import read_export
from tests.comparing import assert_same_rows, collect_rows

CHARACTERS = 'at-,"\\# \t\n\r\0\x1b\N{BYTE ORDER MARK}\N{OPEN BOOK}\N{LINE SEPARATOR}'
TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in product(CHARACTERS, repeat=length)
]
TEXTS += [None, "\\N", "null", "007"]


def make_special_char_rows(num_columns: int) -> list[tuple]:
    rng = random.Random(0)
    random_rows = zip(*(rng.sample(TEXTS, len(TEXTS)) for _ in range(num_columns)))
    return [*random_rows, *((text,) * num_columns for text in TEXTS)]


def numbers(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_dump_round_trip_preserves_rows_and_special_characters(spark, tmp_path):
    rows = [*make_special_char_rows(5), DUMP_COLUMNS]
    write_dump(spark.createDataFrame(rows, SCHEMAS["edition_dump"]), f"{tmp_path}/dump")
    expected = [tuple(value or None for value in row) for row in rows]
    assert_same_rows(read_dump(spark, f"{tmp_path}/dump"), expected)


def test_external_dump_is_read_verbatim(spark, tmp_path):
    payload = ' {"title": "a \\"b\\"\\tc"} '
    (tmp_path / "dump.txt").write_text(
        f'first\tline\n"t"\tk\t1\td\t{payload}\r\nshort\n'
    )
    expected = [('"t"', "k", "1", "d", payload), ("short", None, None, None, None)]
    assert collect_rows(read_dump(spark, str(tmp_path))) == expected
    assert collect_rows(read_dump(spark, str(tmp_path), header=False))[0][:2] == (
        "first",
        "line",
    )


def test_csv_round_trip_preserves_rows_and_special_characters(spark, tmp_path):
    rows = make_special_char_rows(3)
    written_count = write_csv(
        spark.createDataFrame(rows, "a string, b string, c string"), f"{tmp_path}/csv"
    )
    assert written_count == len(rows)
    assert_same_rows(read_csv(spark, f"{tmp_path}/csv"), rows)


def test_csv_shards_are_balanced_and_have_headers(spark, tmp_path):
    write_csv(spark.range(100, numPartitions=1), f"{tmp_path}/csv", shards=7)
    shard_lines = [
        path.read_text().split() for path in (tmp_path / "csv").glob("*.csv")
    ]
    assert sorted(len(lines) - 1 for lines in shard_lines) == [14] * 5 + [15] * 2
    assert {lines[0] for lines in shard_lines} == {"id"}


def test_write_csv_splits_large_partition_unless_shards_is_set(spark, tmp_path):
    for shards, expected_file_count in ((None, 3), (1, 1)):
        write_csv(spark.range(150_000, numPartitions=1), f"{tmp_path}/{shards}", shards)
        csv_df = read_csv(spark, f"{tmp_path}/{shards}", "id long")
        assert len(csv_df.inputFiles()) == expected_file_count
        assert sorted(collect_rows(csv_df)) == [(i,) for i in range(150_000)]


def test_single_partition_export_is_read_as_multiple_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    string_columns = ("edition_key", "isbn_single", "title", "description", "image_url")
    corpus_df = spark.range(10_000, numPartitions=1).select(
        col("id").alias("cover_id"),
        *(lit("two\nlines").alias(name) for name in string_columns),
        lit([0.5, -2.0]).cast("array<float>").alias("image_embedding"),
    )
    exported_df = export_corpus(corpus_df, f"{tmp_path}/csv")
    partition_counts = collect_rows(exported_df.groupBy(spark_partition_id()).count())
    assert max(count for _, count in partition_counts) < 5000
    assert_same_rows(
        exported_df, [(n, *["two\nlines"] * 5, 2, "0.5,-2.0") for n in range(10_000)]
    )


def test_write_csv_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_rows_are_quarantined_when_predicate_is_null(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, True), (2, False), (3, None)], "id int, good boolean"
    )
    accepted_df, quarantine_df = write_with_quarantine(
        df, col("good"), f"{tmp_path}/parts"
    )
    assert collect_rows(accepted_df) == [(1, True)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/parts/part=quarantine"),
        collect_rows(quarantine_df),
    )
    assert quarantine_df.count() == 2


def test_table_reads_latest_replacement_and_subsequent_appends(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().select((col("id") + 10).alias("id")))
    table.append(spark.range(1))
    assert numbers(StoredTable(spark, str(tmp_path))) == [0, 10, 11]
    assert snapshot_df.count() == 2


def test_labelled_write_is_idempotent(spark, tmp_path):
    for _ in range(2):
        StoredTable(spark, str(tmp_path)).append(spark.range(2), "batch-1")
    assert numbers(StoredTable(spark, str(tmp_path))) == [0, 1]


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        StoredTable(spark, str(tmp_path)).replace(
            spark.range(1).filter(raise_error("stopped").isNull())
        )
    StoredTable(spark, str(tmp_path)).replace(spark.range(5), "again")
    next(tmp_path.glob("*again/_SUCCESS")).unlink()
    table = StoredTable(spark, str(tmp_path))
    assert numbers(table) == [0, 1]
    table.replace(spark.range(3), "again")
    assert numbers(table) == [0, 1, 2]


def test_cleanup_deletes_only_directories_created_by_current_run(
    spark, tmp_path, monkeypatch
):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1), "earlier")
    monkeypatch.setattr("dustjacket.sources.folders._made_in_this_run", set())
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2), "own")
    table.replace(spark.range(3), "current")
    assert table.discard_superseded() == [str(next(tmp_path.glob("*earlier")))]
    assert not list(tmp_path.glob("*own")) and numbers(table) == [0, 1, 2]
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_compaction_limits_directory_count(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(75):
        table.append_compacting(
            spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}"
        )
    reopened = StoredTable(spark, str(tmp_path))
    assert numbers(reopened) == list(range(75)) and reopened.has("batch-74")
    assert (
        reopened.versions() == [64, 72, 73, 74, 75]
        and len(list(tmp_path.iterdir())) == 5
    )


def test_generated_export_ids_are_independent_of_sharding(spark, tmp_path):
    df = spark.range(50).selectExpr("string(id % 20) AS title")
    for shards in (1, 4):
        write_csv(df, f"{tmp_path}/{shards}", shards)
    one_shard_df, four_shard_df = (
        read_export(spark, f"{tmp_path}/{shards}") for shards in (1, 4)
    )
    assert_same_rows(one_shard_df, collect_rows(four_shard_df))
    assert_same_rows(one_shard_df.select("export_id"), [(i,) for i in range(50)])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        uri.startswith(checkpoint_uri)
        for uri in materialize(spark.range(9), "numbers").inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")
