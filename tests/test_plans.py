"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from dustjacket.plans import covers as covers_plan
from dustjacket.plans import search as search_plan
from dustjacket.plans import selection
from dustjacket.plans.live_corpus import LiveCorpus
from dustjacket.queries import catalog, covers, inputs, search, streams, vector_steps
from dustjacket.sources.stored import StoredTable
from dustjacket.sources.tables import read_table
from dustjacket.streaming.sinks import UpsertSink
from tests.comparing import assert_same_rows, get_executed_plan


@pytest.fixture
def plan(spark, sample_tables, settings):
    """Return a function that gets a query's physical plan with auto broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    return lambda query: get_executed_plan(query(spark, sample_tables))


@pytest.fixture
def writes(settings, monkeypatch):
    """Capture the physical plan of every subsequent Parquet write, keyed by output path."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans[path] = get_executed_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def count_scans(write_plans: dict[str, str], path_pattern: str) -> int:
    """Count the scans in the write plans whose location matches the pattern."""
    return sum(
        len(re.findall(rf"Location: \S+ \S+{path_pattern}", plan))
        for plan in write_plans.values()
    )


def get_final_plan(df) -> str:
    """Run the query and return its final adaptive plan, where reused subplans appear once."""
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[-:] Exchange ", plan))


def get_shuffled_columns(df) -> set[str]:
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
    return columns


def embedded(spark, folder):
    loaders = (inputs.corpus, inputs.responses, inputs.image_encoder)
    return covers_plan.with_cover_vectors(
        *(load(spark, folder) for load in loaders), output="new"
    )


def test_selection_parses_each_payload_once_in_jvm_without_shuffle(plan):
    plan_text = plan(
        lambda spark, folder: selection.selection(inputs.dump(spark, folder))
    )
    assert (
        plan_text.count("from_json") == 1
        and "Python" not in plan_text
        and count_shuffles(plan_text) == 0
    )
    assert "ReadSchema: struct<json_column:string>" in plan_text


@pytest.mark.parametrize(
    "query",
    [
        catalog.selection_funnel,
        catalog.selection_threshold_grid,
        catalog.language_year_profile,
        catalog.approx_catalog_cardinalities,
        catalog.approx_frequent_subjects,
        catalog.audit_isbns,
    ],
)
def test_profiles_scan_dump_once(plan, query):
    assert plan(query).count("FileScan") == 1


def test_search_shuffles_hits_but_not_corpus(plan):
    downstream, upstream = plan(search.exact_l2_neighbours).split("MapInArrow")
    assert "WindowGroupLimit" in downstream and count_shuffles(upstream) == 0
    assert (
        "ReadSchema: struct<cover_id:bigint,title:string,image_embedding:array<float>>"
        in upstream
    )


def test_threshold_join_does_not_shuffle(plan):
    assert count_shuffles(plan(search.cosine_similarity_join)) == 0


def test_filter_on_encoder_result_does_not_evaluate_udf_twice(plan):
    plan_text = plan(covers.embed_images)
    assert plan_text.count("ArrowEvalPython") == 1 and count_shuffles(plan_text) == 1


@pytest.mark.parametrize(
    "query", [covers.embed_images, vector_steps.corpus_downloads, embedded]
)
def test_response_bodies_are_not_shuffled(spark, sample_tables, query):
    assert "body" not in get_shuffled_columns(query(spark, sample_tables))


@pytest.mark.parametrize(
    "query", [covers.sql_cover_functions, vector_steps.corpus_isbns_in_sql]
)
def test_sql_functions_filter_response_bodies_before_aggregating(plan, query):
    upstream = plan(query).split("partial_max_by")[1].split("FileScan")[0]
    assert "_bits" in upstream and count_shuffles(upstream) == 0


def test_chunks_scan_own_partition_instead_of_response_log(
    spark, sample_tables, tmp_path
):
    embeddings_table = StoredTable(spark, str(tmp_path))
    plans = []
    original_append = embeddings_table.append
    embeddings_table.append = lambda df: plans.append(
        get_executed_plan(df)
    ) or original_append(df)
    loaders = (inputs.selected, inputs.responses, inputs.image_encoder)
    covers_plan.embed_in_chunks(
        *(load(spark, sample_tables) for load in loaders), embeddings_table, 2
    )
    assert len(plans) == 2
    assert all(
        text.count("FileScan") == 1 and "PartitionFilters: [isnot" in text
        for text in plans
    )


def test_materialized_stages_do_not_duplicate_work(spark, awkward_tables, writes):
    covers.fetch_embed_export(spark, awkward_tables)
    assert re.findall("/(winners|bodies)-", " ".join(writes)) == ["winners"]
    assert [
        count_shuffles(plan) for path, plan in writes.items() if "/vectors/" in path
    ] == [0, 0]


def test_export_join_scans_listings_once(spark, awkward_tables, plan, tmp_path):
    editions_df = selection.selection(inputs.dump(spark, awkward_tables))
    embed_inputs = (
        load(spark, awkward_tables) for load in (inputs.responses, inputs.image_encoder)
    )
    embeddings = covers_plan.embed_in_chunks(
        editions_df, *embed_inputs, StoredTable(spark, str(tmp_path)), 1
    )
    assert (
        plan(
            lambda *_: covers_plan.join_stored_embeddings(editions_df, embeddings)
        ).count("/ranges-")
        == 1
    )


def test_corpus_update_scans_response_log_once_and_merges_without_shuffle(
    spark, awkward_tables, writes, tmp_path
):
    loaders = (inputs.dump, inputs.changes, inputs.responses, inputs.image_encoder)
    dump, changes, responses, encoder = (
        load(spark, awkward_tables) for load in loaders
    )
    corpus = LiveCorpus(spark, str(tmp_path))
    corpus.build(dump, responses, encoder)
    build_scans = count_scans(writes, "cover_responses")
    corpus.update(dump, changes, responses, encoder)
    assert count_scans(writes, "cover_responses") - build_scans == 1
    assert count_shuffles(writes[f"{tmp_path}/commit=00000002-append-merge-2"]) == 0


def test_cover_stream_computes_duplicate_urls_once(spark, awkward_tables, writes):
    vectors_df = streams.stream_embed_covers(spark, awkward_tables)
    batch_plans = [plan for path, plan in writes.items() if "-batch-" in path]
    assert [plan.count("InMemoryTableScan") for plan in batch_plans] == [2, 2, 2]
    read_plan = get_final_plan(vectors_df)
    assert (
        read_plan.count("FileScan") == 3 and read_plan.count("- BroadcastExchange") == 1
    )


@pytest.mark.parametrize(("untouched", "file_scans"), [(0, 3), (5000, 5)])
def test_upsert_skips_merging_unchanged_keys_only_for_large_base(
    spark, tmp_path, untouched, file_scans
):
    unchanged_rows = [(str(i), 1, "other") for i in range(untouched)]
    batches = [
        [
            (None, 1, "old"),
            ("tied", 1, "b"),
            ("twice", 1, None),
            ("late", 2, "kept"),
            *unchanged_rows,
        ],
        [],
        [
            (None, 2, "new"),
            ("tied", 1, "a"),
            *[("twice", 1, None)] * 2,
            ("late", None, "lost"),
        ],
    ]
    sink = UpsertSink(spark, str(tmp_path), ["key"], ["version"], make=lambda df: df)
    for i, rows in enumerate(batches):
        batch_df = spark.createDataFrame(rows, "key string, version int, text string")
        sink.store(batch_df.coalesce(1), f"batch-{i}")
    latest_rows = [
        (None, 2, "new"),
        ("tied", 1, "b"),
        ("twice", 1, None),
        ("late", 2, "kept"),
    ]
    assert_same_rows(sink.read(), latest_rows + unchanged_rows)
    assert get_final_plan(sink.read()).count("FileScan") == file_scans


def test_search_within_selection_does_not_shuffle_vectors(spark, sample_tables):
    shuffled_columns = get_shuffled_columns(
        search.search_within_selection(spark, sample_tables)
    )
    assert shuffled_columns and not shuffled_columns & {"vector", "image_embedding"}


def test_large_top_k_does_not_inflate_join_for_other_requests(
    spark, sample_tables, monkeypatch
):
    joined_dfs = []
    original_join = search_plan.lookup_join
    monkeypatch.setattr(
        search_plan,
        "lookup_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[0],
    )
    token = read_table(spark, sample_tables, "text_weights").first().token
    requests_df = spark.range(2000).selectExpr(
        "id AS request_id",
        "'text' AS search_criterion",
        f"'{token}' AS query_text",
        "if(id = 0, 2000000000, 4) AS top_k",
    )
    loaders = (inputs.corpus, inputs.text_encoder, inputs.image_encoder)
    images_df = read_table(spark, sample_tables, "query_images")
    static_inputs = (load(spark, sample_tables) for load in loaders)
    hits_df = search_plan.answer_requests(requests_df, images_df, *static_inputs)
    assert 4 * 2000 < hits_df.count() <= joined_dfs[0].count() < 2 * hits_df.count()


def test_refresh_parses_only_changed_dump_records(plan):
    assert "LeftSemi" in plan(catalog.refresh_selection).rpartition("from_json")[2]


@pytest.mark.parametrize(
    "query",
    [
        catalog.profile_catalog_subjects,
        catalog.top_subjects_by_year,
        catalog.subject_pairs,
        covers.sql_cover_functions,
        search.answer_search_requests,
        search.metric_agreement,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_or_single_partition(plan, query):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan(query))


def test_single_partition_csv_export_is_read_back_in_parallel(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    vector_expr = "array(float(id), 0.5F) AS image_embedding"
    df = spark.range(10_000, numPartitions=1).selectExpr("id", vector_expr)
    exported_df = covers_plan.export_covers(df, f"{tmp_path}/csv")
    partition_counts_df = (
        exported_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 5000
    assert sorted(exported_df.collect()) == [(i, [i, 0.5]) for i in range(10_000)]
