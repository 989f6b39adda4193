"""Tests for job failure recovery and idempotency."""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from dustjacket.operators.collection import VectorCollection
from dustjacket.operators.image_encoder import GridImageEncoder
from dustjacket.operators.ranking import last_per_key
from dustjacket.plans import corpus, covers, end_to_end, selection
from dustjacket.plans.catalog import EditionStore, validate_dump
from dustjacket.plans.live_corpus import LiveCorpus
from dustjacket.queries import inputs, streams
from dustjacket.sources.cover_service import ResponseLog
from dustjacket.sources.stored import StoredTable
from dustjacket.sources.tables import read_table
from dustjacket.sources.vector_files import read_export
from dustjacket.streaming import jobs, sinks
from dustjacket.streaming.replay import replay
from dustjacket.streaming.sinks import UpsertSink
from tests.comparing import assert_same_rows, collect_rows
from tests.picture_files import png


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@dataclass
class SpyCoverSource:
    """Records requested URLs and raises ``Stopped`` once the fetch limit is exceeded."""

    source: ResponseLog
    fetches_left: int = 99
    asked: list[str] = field(default_factory=list)

    def fetch(self, urls, step=None):
        self.fetches_left -= 1
        if self.fetches_left < 0:
            raise Stopped
        self.asked += [row.image_url for row in urls.collect()]
        return self.source.fetch(urls, step)


@pytest.fixture
def given(spark, awkward_tables):
    """Return a helper that calls ``reader(spark, directory, *args)`` on the edge-case tables."""
    return lambda reader, *args: reader(spark, awkward_tables, *args)


def test_embedding_resumes_after_interruption(spark, given, tmp_path):
    def run_embedding(source, table_name="work"):
        table = StoredTable(spark, f"{tmp_path}/{table_name}")
        return covers.embed_in_chunks(
            given(inputs.selected), source, given(inputs.image_encoder), table, 3
        )

    response_log = given(inputs.responses)
    first_spy = SpyCoverSource(response_log, fetches_left=2)
    second_spy = SpyCoverSource(response_log)
    with pytest.raises(Stopped):
        run_embedding(first_spy)
    resumed_df = run_embedding(second_spy)
    expected = [(url, 1) for url in first_spy.asked] + [
        (url, 2) for url in second_spy.asked
    ]
    assert first_spy.asked and second_spy.asked
    assert_same_rows(resumed_df.select("image_url", "run_number"), expected)
    assert_same_rows(
        run_embedding(SpyCoverSource(given(inputs.responses), 0)),
        collect_rows(resumed_df),
    )
    uninterrupted_df = run_embedding(given(inputs.responses), "other")
    assert_same_rows(
        resumed_df.drop("run_number"), collect_rows(uninterrupted_df.drop("run_number"))
    )


def test_covers_are_fetched_once_and_exported_with_stable_ids(spark, given, tmp_path):
    editions_df = selection.selection(given(inputs.dump))
    encoder = given(inputs.image_encoder)
    spy = SpyCoverSource(given(inputs.responses), fetches_left=1)
    covers.fetch_covers(editions_df, spy, f"{tmp_path}/bodies")
    assert len(spy.asked) == len(set(spy.asked))

    response_log = ResponseLog(spark.read.parquet(f"{tmp_path}/bodies"))
    embeddings_table = StoredTable(spark, f"{tmp_path}/vectors")
    partial_df = covers.embed_in_chunks(
        editions_df, response_log, encoder, embeddings_table, 3, stop_after=1
    )
    with pytest.raises(ValueError, match="yet to be embedded"):
        covers.join_stored_embeddings(editions_df, partial_df)
    complete_df = covers.embed_in_chunks(
        editions_df, response_log, encoder, embeddings_table, 2
    )
    exported_df = covers.export_covers(
        covers.join_stored_embeddings(editions_df, complete_df), f"{tmp_path}/export"
    )

    expected_df = covers.embed_covers(
        editions_df.repartition(5), spy.source, encoder, numbered=True
    )
    assert_same_rows(exported_df, collect_rows(expected_df))
    ids_df = read_export(spark, f"{tmp_path}/export").select("export_id")
    assert_same_rows(ids_df.distinct(), collect_rows(exported_df.select("export_id")))


def test_rerun_skips_completed_stages(given, tmp_path):
    def run_pipeline(dump_df, source):
        encoders = given(inputs.image_encoder), given(inputs.text_encoder)
        sentences_df = given(read_table, "query_sentences")
        return collect_rows(
            end_to_end.dump_to_search(
                dump_df, sentences_df, source, *encoders, str(tmp_path)
            )
        )

    dump_df = given(inputs.dump)
    failing_source = SpyCoverSource(given(inputs.responses), 0)
    with pytest.raises(Stopped):
        run_pipeline(dump_df, failing_source)
    hits = run_pipeline(dump_df.limit(0), given(inputs.responses))
    assert hits
    assert_same_rows(run_pipeline(dump_df.limit(0), failing_source), hits)


def test_validation_accepts_or_quarantines_every_row(given, tmp_path):
    accepted_df, quarantine_df, reason_counts = validate_dump(
        given(inputs.dump), f"{tmp_path}/out"
    )
    assert_same_rows(
        accepted_df.union(quarantine_df.drop("reason")),
        collect_rows(given(inputs.dump)),
    )
    assert (
        sum(reason_counts.values()) == quarantine_df.count() and len(reason_counts) == 6
    )


def test_merge_changes_is_order_independent_and_idempotent(spark, given, tmp_path):
    batch_store = EditionStore(spark, f"{tmp_path}/a")
    incremental_store = EditionStore(spark, f"{tmp_path}/b")
    dump_df = given(inputs.dump)
    changes_df = given(inputs.changes)
    batch_store.load_dump(dump_df)
    batch_store.merge_changes(changes_df)
    incremental_store.merge_changes(changes_df.filter("revision > 2"))
    incremental_store.load_dump(dump_df)
    incremental_store.merge_changes(changes_df)
    EditionStore(spark, f"{tmp_path}/b").merge_changes(changes_df)
    assert_same_rows(incremental_store.editions(), collect_rows(batch_store.editions()))
    assert_same_rows(incremental_store.rejected(), collect_rows(batch_store.rejected()))
    reasons = {row.reason for row in batch_store.rejected().collect()}
    assert reasons == {"no_key", "bad_revision", "bad_payload"}


def test_repeated_merge_export_preserves_titles_and_vectors(spark, given, tmp_path):
    store = corpus.CoverVectorStore(spark, str(tmp_path))
    store.merge_corpus(given(inputs.corpus))
    store.merge_export(given(inputs.export))
    vectors = collect_rows(store.vectors().drop("action"))
    rejected_count = store.rejected().count()
    corpus.CoverVectorStore(spark, str(tmp_path)).merge_export(given(inputs.export))
    assert_same_rows(store.vectors().drop("action"), vectors)
    assert store.rejected().count() == rejected_count > 0


def test_corpus_update_is_incremental_and_idempotent(spark, given, tmp_path):
    catalog_dfs = (given(inputs.dump), given(inputs.changes))
    encoder = given(inputs.image_encoder)
    response_log = given(inputs.responses)
    path = str(tmp_path)
    LiveCorpus(spark, path).build(catalog_dfs[0], response_log, encoder)
    initial_df = LiveCorpus(spark, path).rows()
    with pytest.raises(Stopped):
        LiveCorpus(spark, path).update(
            *catalog_dfs, SpyCoverSource(response_log, 0), encoder
        )
    assert_same_rows(LiveCorpus(spark, path).rows(), collect_rows(initial_df))

    spy = SpyCoverSource(response_log)
    assert not LiveCorpus(spark, path).update(*catalog_dfs, spy, encoder).isEmpty()
    assert not set(spy.asked) & {row.image_url for row in initial_df.collect()}
    assert LiveCorpus(spark, path).update(*catalog_dfs, response_log, encoder).isEmpty()
    assert len(list(tmp_path.iterdir())) == 2


def test_prune_stale_removes_only_stale_rows_and_is_idempotent(spark, given, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(given(inputs.corpus))
    stale_df = corpus.prune_stale(table, given(inputs.dump), given(inputs.changes))
    assert_same_rows(
        table.read(),
        collect_rows(given(inputs.corpus).join(stale_df, "cover_id", "left_anti")),
    )
    assert corpus.prune_stale(
        table, given(inputs.dump), given(inputs.changes)
    ).isEmpty()


def test_deduplicate_corpus_is_idempotent(given, tmp_path):
    deduped_df = corpus.deduplicate_corpus(given(inputs.corpus), f"{tmp_path}/once")
    assert (
        corpus.deduplicate_corpus(deduped_df, f"{tmp_path}/twice").count()
        == deduped_df.count()
    )


STREAMS = {
    streams.stream_year_counts: ("edition_dump", jobs.year_counts, {}),
    streams.stream_select_fiction: ("edition_changes", jobs.embedding_queue, {}),
    streams.stream_edition_upserts: ("edition_changes", jobs.edition_states, {}),
    streams.stream_embed_covers: (
        "cover_responses",
        jobs.cover_vectors,
        {"encoder": inputs.image_encoder},
    ),
    streams.stream_fetch_health: ("cover_responses", jobs.fetch_health, {}),
    streams.stream_saved_searches: (
        "cover_vectors",
        jobs.saved_searches,
        {"queries": inputs.sentences},
    ),
    streams.stream_search_requests: (
        "search_requests",
        jobs.text_answers,
        {"corpus": inputs.corpus, "encoder": inputs.text_encoder},
    ),
}


@pytest.mark.parametrize("query", STREAMS)
def test_stream_recovers_from_failures_before_and_after_write(
    spark, given, tmp_path, query
):
    table_name, make_job, kwarg_readers = STREAMS[query]
    input_df = given(read_table, table_name)
    input_df.repartition(4).write.parquet(f"{tmp_path}/inbox")
    stream_reader = spark.readStream.schema(input_df.schema).option(
        "maxFilesPerTrigger", 1
    )

    def recreate_job():
        job_kwargs = {name: given(reader) for name, reader in kwarg_readers.items()}
        return make_job(
            stream_reader.parquet(f"{tmp_path}/inbox"), f"{tmp_path}/out", **job_kwargs
        )

    def store_with_failure(store, fail_at, fail_after_write, batch_df, label):
        if label != fail_at or fail_after_write:
            store(batch_df, label)
        if label == fail_at:
            raise Stopped

    for fail_at, fail_after_write in (("batch-1", True), ("batch-2", False)):
        job = recreate_job()
        job.sink.store = partial(
            store_with_failure, job.sink.store, fail_at, fail_after_write
        )
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up()
    job, expected_df = recreate_job(), given(query)
    job.catch_up()
    assert_same_rows(
        job.sink.read().select(*expected_df.columns), collect_rows(expected_df)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_repeated_text_queries_reuse_cached_results(
    spark, given, tmp_path, monkeypatch
):
    requests_df = given(read_table, "search_requests")
    input_path = f"{tmp_path}/inbox"
    requests_df.write.parquet(input_path)
    stream_df = spark.readStream.schema(requests_df.schema).parquet(input_path)
    static_inputs = given(inputs.corpus), given(inputs.text_encoder)
    job = jobs.text_answers(stream_df, f"{tmp_path}/out", *static_inputs)
    job.catch_up()
    initial_results = collect_rows(job.sink.read().drop("request_id"))
    monkeypatch.setattr(jobs, "closest_covers", None)
    requests_df.withColumn("request_id", -1 - requests_df.request_id).write.parquet(
        input_path, "append"
    )
    job.catch_up()
    assert_same_rows(job.sink.read().drop("request_id"), initial_results * 2)


def test_collection_stream_recovers_from_failure_between_insert_and_index(
    spark, given, tmp_path
):
    def recreate_collection_and_job():
        collection = VectorCollection(spark, str(tmp_path), "covers")
        return collection, jobs.growing_collection(
            stream_df, f"{tmp_path}/work", collection
        )

    def simulate_failure():
        raise Stopped

    corpus_df = given(inputs.corpus)
    corpus_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(corpus_df.schema).parquet(f"{tmp_path}/inbox")
    VectorCollection(spark, str(tmp_path), "covers").create()
    collection, job = recreate_collection_and_job()
    collection.index = simulate_failure
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up()
    collection, job = recreate_collection_and_job()
    job.catch_up()
    assert list(tmp_path.glob("covers/indexes/*"))
    valid_count = corpus_df.filter(collection.verdict() == "loaded").count()
    assert collection.rows().count() == collection.index().rows().count() == valid_count


def test_upsert_sink_compacts_periodically(spark, tmp_path):
    sink = UpsertSink(spark, str(tmp_path), ["key"], ["version"], merge_every=2)
    for batch_id, version in enumerate([1, 9, 3, 4, 5, 6]):
        batch_df = spark.createDataFrame(
            [("hot", version), (str(batch_id), 0)], "key string, version int"
        )
        sink.store(batch_df, f"batch-{batch_id}")
    assert_same_rows(
        sink.read(), [("hot", 9), *((str(batch_id), 0) for batch_id in range(6))]
    )
    assert (
        len(sink.table.versions()) == 2
        and len(list((tmp_path / "table").iterdir())) == 4
    )


def test_streamed_vectors_are_shuffled_only_for_duplicate_urls(spark, monkeypatch):
    shuffled_urls = set()

    def spy_last_per_key(df, keys, order):
        shuffled_urls.update(row.image_url for row in df.collect())
        return last_per_key(df, keys, order)

    # The images and the corrupt response body are synthetic test data.
    dark, light = (png(np.full((4, 4, 3), intensity)) for intensity in (0, 255))
    rows = [(i, f"once-{i}", dark) for i in range(60)]
    rows += [(71, "again", light)] * 4 + [(70, "again", dark), (72, "again", b"broken")]
    responses_df = spark.createDataFrame(
        rows, "response_id long, image_url string, body binary"
    )
    responses_df = responses_df.selectExpr(
        "*", "timestamp_ntz'2024-06-01' AS fetched_at"
    )
    monkeypatch.setattr(sinks, "last_per_key", spy_last_per_key)
    make_job = partial(jobs.cover_vectors, encoder=GridImageEncoder(np.ones((48, 1))))
    assert_same_rows(
        replay(responses_df, make_job).drop("fetched_at"),
        [("again", 71, [24.0]), *((f"once-{i}", i, [-24.0]) for i in range(60))],
    )
    assert shuffled_urls == {"again"}


def test_upsert_sink_compacts_transformed_rows(spark, tmp_path):
    def filter_odd_versions(df):
        return df.filter("version % 2 = 1")

    sink = UpsertSink(
        spark,
        str(tmp_path),
        ["key"],
        ["version"],
        merge_every=2,
        make=filter_odd_versions,
    )
    for batch_id, version in enumerate([1, 9, 10, 3]):
        rows = [(None, version), (None, 5), (str(batch_id), 1)]
        sink.store(
            spark.createDataFrame(rows, "key string, version int"), f"batch-{batch_id}"
        )
    assert_same_rows(
        sink.read(), [(None, 9), *((str(batch_id), 1) for batch_id in range(4))]
    )
    assert len(sink.table.versions()) == 2
