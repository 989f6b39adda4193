"""End-to-end tests that chain the CLI commands in typical user workflows."""

import json

import pytest
from pyspark.errors import AnalysisException

from dustjacket.cli import main
from dustjacket.kernels import codecs
from dustjacket.queries import catalog_sql, inputs, streams_sql
from dustjacket.sources.csv_files import read_csv
from dustjacket.sources.dump_files import write_dump
from dustjacket.sources.stored import StoredTable
from tests.brute_force import InMemoryTables
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def work(spark, awkward_tables, tmp_path_factory):
    """Create a working directory with dump files and the `select` and `embed` outputs."""
    folder = tmp_path_factory.mktemp("work")
    write_dump(inputs.dump(spark, awkward_tables), f"{folder}/dump")
    main(["select", f"{folder}/dump", f"{folder}/selection", "--shards", "4"])
    main(
        [
            "embed",
            f"{folder}/selection",
            f"{folder}/export",
            *cover_options(awkward_tables),
        ]
    )
    return folder


def cover_options(tables_dir: str) -> list[str]:
    return [
        "--model",
        tables_dir,
        "--responses",
        f"{tables_dir}/cover_responses.parquet",
    ]


def count_printed_rows(capsys) -> int:
    return (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) - 1
    )


def parse_printed_hits(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.split("\n")[:-1]]


def test_profile_commands(spark, work, awkward_tables, capsys):
    for name, schema, sql in (
        ("years", "year int, count long", catalog_sql.PROFILE_CATALOG_YEARS),
        (
            "subjects",
            "subject string, count long, rank long",
            catalog_sql.PROFILE_CATALOG_SUBJECTS,
        ),
    ):
        main([f"profile-{name}", f"{work}/dump", f"{work}/{name}"])
        report_df = read_csv(spark, f"{work}/{name}", schema)
        assert_same_rows(report_df, collect_rows(run_sql(awkward_tables, sql)))
    assert "|2015|" in capsys.readouterr().out


def test_select_logs_row_count_and_rejects_existing_output_path(work, caplog):
    main(
        [
            "select",
            f"{work}/dump",
            f"{work}/none",
            "--min-year",
            "3000",
            "--shards",
            "2",
        ]
    )
    assert "Selected 0 editions" in caplog.text
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["select", f"{work}/dump", f"{work}/none"])


def test_search_on_export_and_imported_corpus(work, awkward_tables, capsys):
    options = ["--model", awkward_tables, "--hits", "3"]
    main(["import-corpus", f"{work}/export", f"{work}/corpus"])
    main(["search-sentences", f"{work}/corpus", "salt sea", "dragon", *options])
    assert [hit["rank"] for hit in parse_printed_hits(capsys)] == [1, 2, 3] * 2
    (work / "cover.png").write_bytes(
        InMemoryTables(awkward_tables).rows("query_images")[0]["body"]
    )
    main(
        [
            "search-pictures",
            f"{work}/export",
            f"{work}/cover.png",
            "--format",
            "csv",
            *options,
        ]
    )
    assert len(parse_printed_hits(capsys)) == 3


def test_large_batch_search_returns_all_hits(spark, work, sample_tables, capsys):
    corpus = f"{sample_tables}/cover_vectors.parquet"
    model_args = ["--model", sample_tables]
    sentences = [
        row["token"] for row in InMemoryTables(sample_tables).rows("text_weights")[:100]
    ]
    main(["search-sentences", corpus, *sentences, *model_args])
    main(
        ["search-sentences", corpus, *sentences, *model_args, "--save", f"{work}/saved"]
    )
    saved_df = spark.read.parquet(f"{work}/saved")
    assert saved_df.count() == 1500 and "description" in saved_df.columns
    assert_same_rows(
        saved_df, [tuple(hit.values()) for hit in parse_printed_hits(capsys)]
    )
    main(
        [
            "search-batch",
            corpus,
            sample_tables,
            f"{work}/batch",
            *model_args,
            "--hits",
            "2",
        ]
    )
    max_ranks_df = spark.read.parquet(f"{work}/batch").groupBy("kind").max("rank")
    assert_same_rows(max_ranks_df, [("text", 2), ("image", 2)])


def test_live_run_fails_fast_without_jpeg_decoder(work, awkward_tables, monkeypatch):
    monkeypatch.setattr(codecs, "find_spec", lambda name: None)
    with pytest.raises(codecs.MissingDecoderError):
        main(
            [
                "embed-resumably",
                f"{work}/selection",
                f"{work}/live",
                "--model",
                awkward_tables,
            ]
        )
    assert not (work / "live").exists()


def test_updated_corpus_is_searchable(work, awkward_tables, capsys):
    catalog_paths = [f"{work}/dump", f"{awkward_tables}/edition_changes.parquet"]
    main(
        [
            "update-corpus",
            f"{work}/current",
            *catalog_paths,
            *cover_options(awkward_tables),
        ]
    )
    options = ["--model", awkward_tables, "--format", "live", "--hits", "2"]
    main(["search-sentences", f"{work}/current", "salt sea", *options])
    assert len(parse_printed_hits(capsys)) == 2


def test_collection_commands(work, awkward_tables, capsys, caplog):
    collection_args = [f"{work}/collections", "covers"]
    main(["create-collection", *collection_args])
    assert (
        "Collection covers does not exist" in caplog.text
        and count_printed_rows(capsys) == 3
    )
    main(["load-collection", *collection_args, f"{work}/export", f"{work}/load"])
    main(["rebuild-collection", *collection_args])
    main(["search-collection", *collection_args, "salt sea", "--model", awkward_tables])
    assert capsys.readouterr().out.count("\n\n") == 3


def test_run_all(work, awkward_tables, capsys):
    main(
        [
            "run-all",
            f"{work}/dump",
            f"{work}/stages",
            "salt sea",
            *cover_options(awkward_tables),
        ]
    )
    assert len(parse_printed_hits(capsys)) == 15


def test_staged_fetch_embed_export_matches_single_step_export(
    spark, work, awkward_tables
):
    selection_path = f"{work}/selection"
    responses_path = f"{awkward_tables}/cover_responses.parquet"
    main(["fetch", selection_path, f"{work}/bodies", "--responses", responses_path])
    options = [
        "--chunks",
        "2",
        "--model",
        awkward_tables,
        "--responses",
        f"{work}/bodies",
    ]
    main(["embed-resumably", selection_path, f"{work}/chunks", *options])
    assert len(StoredTable(spark, f"{work}/chunks").versions()) == 2
    main(["export", selection_path, f"{work}/chunks", f"{work}/staged"])
    assert_same_rows(
        read_csv(spark, f"{work}/staged"),
        collect_rows(read_csv(spark, f"{work}/export")),
    )


def test_stream(spark, work, awkward_tables):
    main(["stream", "year-counts", f"{work}/dump", f"{work}/stream"])
    expected = collect_rows(run_sql(awkward_tables, streams_sql.STREAM_YEAR_COUNTS))
    assert_same_rows(StoredTable(spark, f"{work}/stream/table").read(), expected)


def test_saved_searches_stream_requires_tables_option(spark, work, awkward_tables):
    inputs.corpus(spark, awkward_tables).write.parquet(f"{work}/arriving-covers")
    command = ["stream", "saved-searches", f"{work}/arriving-covers", f"{work}/hits"]
    with pytest.raises(SystemExit, match="--tables"):
        main(command)
    main([*command, "--tables", awkward_tables])
    expected = collect_rows(run_sql(awkward_tables, streams_sql.STREAM_SAVED_SEARCHES))
    assert_same_rows(StoredTable(spark, f"{work}/hits/table").read(), expected)


def test_query(spark, work, awkward_tables):
    main(["query", "selection_funnel", awkward_tables, "--save", f"{work}/funnel"])
    assert spark.read.parquet(f"{work}/funnel").count() == 7
