"""Tests for IVF index and vector collection persistence across runs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name

from dustjacket.kernels.arrays import to_list_array
from dustjacket.kernels.metrics import SQUARED_DISTANCE
from dustjacket.operators.collection import VectorCollection
from dustjacket.operators.ivf import IvfIndex
from dustjacket.operators.kmeans import fit_kmeans
from dustjacket.operators.neighbours import nearest
from dustjacket.operators.pairing import BROADCAST_QUERIES, JoinStrategy
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows


def make_clustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    """Generate vectors in twelve clusters, with a third of them duplicates of the first."""
    centres = np.random.default_rng(9).normal(size=(12, 8))
    rng = np.random.default_rng(seed)
    vectors = centres[rng.integers(0, 12, count)] + rng.normal(0, 0.2, (count, 8))
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def make_vector_df(spark, vectors: np.ndarray, columns=("id", "vector")):
    return spark.createDataFrame(
        pa.table([np.arange(len(vectors)), to_list_array(vectors)], list(columns))
    )


@pytest.fixture(scope="module")
def queries(spark):
    return make_vector_df(
        spark, make_clustered_vectors(30, seed=5), ("query", "query_vector")
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Return an index reopened from disk, with one partition per cell to mimic a large index."""
    path = str(tmp_path_factory.mktemp("index"))
    IvfIndex(spark, path).build(
        make_vector_df(spark, make_clustered_vectors(600)), max_cells=12, shelf_rows=1
    )
    return IvfIndex(spark, path)


def test_kmeans_fits_all_rows_after_warm_start_on_sample(spark):
    vectors = make_clustered_vectors(9000)
    centroids, sizes, cost = fit_kmeans(make_vector_df(spark, vectors), max_cells=4)
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assignments = distances.argmin(axis=1)
    assert sizes.tolist() == np.bincount(assignments).tolist()
    assert cost == pytest.approx(distances.min(axis=1).sum())
    means = np.array(
        [vectors[assignments == cell].mean(axis=0) for cell in range(len(sizes))]
    )
    assert ((vectors[:, None] - means) ** 2).sum(axis=2).min(
        axis=1
    ).sum() >= 0.99 * cost


@pytest.mark.parametrize(
    "pairing", [BROADCAST_QUERIES, JoinStrategy(max_broadcast_rows=1, block_rows=20)]
)
def test_probing_every_cell_is_exact(spark, index, queries, pairing):
    exact_df = nearest(
        queries,
        make_vector_df(spark, make_clustered_vectors(600)),
        3,
        SQUARED_DISTANCE,
        ties=["id"],
    )
    assert_same_rows(
        index.search(queries, probes=12, pairing=pairing), collect_rows(exact_df)
    )


def test_search_prunes_unprobed_partitions(index, queries):
    plan = get_executed_plan(index.search(queries.filter("query = 1"), k=1, probes=1))
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "shelf" in filters and "=" in filters


def test_single_cell_is_read_from_its_partition(index):
    cell_df = index.rows([3])
    assert_same_rows(cell_df, collect_rows(index.rows().filter("cell = 3")))
    assert all(
        "shelf=3/" in path
        for (path,) in collect_rows(cell_df.select(input_file_name()))
    )


def test_build_computes_each_row_once(spark, tmp_path):
    rows_computed = spark.sparkContext.accumulator(0)
    df = make_vector_df(spark, make_clustered_vectors(1500))

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    instrumented_df = df.mapInArrow(count_rows, df.schema)
    # Use few enough cells that early iterations run on a sample and the final ones on all rows.
    built_index = IvfIndex(spark, str(tmp_path)).build(instrumented_df, max_cells=2)
    assert rows_computed.value == built_index.rows().count() == 1500


def test_build_fails_if_index_exists(spark, index):
    with pytest.raises(FileExistsError):
        index.build(make_vector_df(spark, make_clustered_vectors(30)))


def test_append_is_idempotent_and_preserves_files_and_centroids(spark, tmp_path):
    built_index = IvfIndex(spark, str(tmp_path)).build(
        make_vector_df(spark, make_clustered_vectors(90))
    )
    files = set(built_index.rows().inputFiles())
    centroids = collect_rows(built_index.cells.to_frame())
    for count in (20, 20, 30):
        IvfIndex(spark, str(tmp_path)).append(
            make_vector_df(spark, make_clustered_vectors(30, seed=1)[:count]), "later"
        )
    reopened_index = IvfIndex(spark, str(tmp_path))
    assert_same_rows(
        reopened_index.rows().groupBy("batch").count(), [("initial", 90), ("later", 30)]
    )
    assert files < set(reopened_index.rows().inputFiles())
    assert collect_rows(reopened_index.cells.to_frame()) == centroids


def test_rebuild_preserves_rows_and_keeps_old_index_on_failure(
    spark, tmp_path, monkeypatch
):
    old_index = IvfIndex(spark, str(tmp_path)).build(
        make_vector_df(spark, make_clustered_vectors(15))
    )
    old_index.append(
        make_vector_df(spark, make_clustered_vectors(150, seed=1)), "later"
    )
    original_rows = collect_rows(old_index.rows())
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(IvfIndex, "_store", None)
        IvfIndex(spark, str(tmp_path)).rebuild()
    assert len(IvfIndex(spark, str(tmp_path)).cells) == len(old_index.cells) == 2

    IvfIndex(spark, str(tmp_path)).rebuild()
    new_index = IvfIndex(spark, str(tmp_path))
    columns = ("batch", "id", "vector")
    assert len(new_index.cells) > 6
    assert_same_rows(
        new_index.rows().select(*columns),
        collect_rows(old_index.rows().select(*columns)),
    )
    assert_same_rows(old_index.rows(), original_rows)


def make_titled_vector_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), "title string, image_embedding array<float>"
    )


def test_collection_enforces_constraints_across_runs(spark, tmp_path):
    VectorCollection(spark, str(tmp_path), "books").create(
        dimension=2, max_title_length=3
    )
    collection = VectorCollection(spark, str(tmp_path), "books")
    valid_row = ("\N{OPEN BOOK}" * 3, [1.0, 2.0])
    collection.insert(make_titled_vector_df(spark, valid_row))
    for invalid_row in (
        ("long", [1.0, 2.0]),
        (None, [1.0, 2.0]),
        ("a", [1.0]),
        ("a", None),
    ):
        with pytest.raises(PySparkException, match="Refused by books"):
            VectorCollection(spark, str(tmp_path), "books").insert(
                make_titled_vector_df(spark, valid_row, invalid_row)
            )
    assert collect_rows(collection.rows().drop("id")) == [valid_row]


def test_recreating_collection_requires_replace_and_drops_data(spark, tmp_path):
    collection = VectorCollection(spark, str(tmp_path), "books")
    with pytest.raises(FileNotFoundError, match="does not exist"):
        collection.index()
    collection.create(dimension=1)
    collection.insert(make_titled_vector_df(spark, ("a", [1.0]), ("a", [1.0])))
    collection.index()
    with pytest.raises(FileExistsError):
        collection.create()
    assert VectorCollection(spark, str(tmp_path), "books").create(replace=True) == 2
    assert spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count() == 0


def test_drop_in_later_run_lists_data_dirs_without_deleting_them(
    spark, tmp_path, monkeypatch
):
    def open_collection(name):
        return VectorCollection(spark, str(tmp_path), name)

    for name in ("books", "books_new"):
        open_collection(name).create(dimension=1)
        open_collection(name).insert(make_titled_vector_df(spark, ("a", [1.0])))
    data_dirs = sorted(map(str, tmp_path.glob("books/rows/*")))
    monkeypatch.setattr("dustjacket.sources.folders._made_in_this_run", set())
    assert (
        open_collection("books").drop() == open_collection("books").drop() == data_dirs
    )
    assert open_collection("absent").drop() == [] and not (tmp_path / "absent").exists()
    assert (
        not open_collection("books").exists()
        and open_collection("books_new").rows().count() == 1
    )
    assert (
        open_collection("books").create() == 0
        and open_collection("books").rows().isEmpty()
    )


def test_index_rebuilds_on_growth_and_otherwise_appends_incrementally(spark, tmp_path):
    def insert_and_index(count, seed):
        collection = VectorCollection(spark, str(tmp_path), "books")
        collection.insert(
            make_titled_vector_df(
                spark, *(("a", v) for v in make_clustered_vectors(count, seed).tolist())
            )
        )
        return collection.index()

    VectorCollection(spark, str(tmp_path), "books").create(dimension=8, index_cells=30)
    assert len(insert_and_index(8, 0).cells) == 1
    rebuilt_index = insert_and_index(600, 1)
    assert len(rebuilt_index.cells) >= 15
    files = set(rebuilt_index.rows().inputFiles())
    appended_index = insert_and_index(5, 2)
    assert (
        files < set(appended_index.rows().inputFiles())
        and appended_index.rows().count() == 613
    )


def test_small_inserts_are_compacted_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dustjacket.sources.stored._FOLDERS_PER_MERGE", 2)
    collection = VectorCollection(spark, str(tmp_path), "books")
    collection.create(dimension=1, index_cells=1)
    for title in "abcd":
        collection.insert(make_titled_vector_df(spark, (title, [1.0])))
        index = collection.index()
    assert_same_rows(
        index.rows().select("id"), collect_rows(collection.rows().select("id"))
    )
    assert index.rows().count() == 4 and len(index.rows().inputFiles()) == 1


def test_index_reflects_inserts_and_collection_replacement(spark, tmp_path):
    query_df = spark.createDataFrame(
        [(0, [9.0])], "query long, query_vector array<float>"
    )

    def open_collection():
        return VectorCollection(spark, str(tmp_path), "books")

    def search_titles():
        return [
            hit.title
            for hit in open_collection().search(query_df).orderBy("rank").collect()
        ]

    open_collection().create(dimension=1)
    assert search_titles() == []
    open_collection().insert(make_titled_vector_df(spark, ("far", [1.0])))
    assert search_titles() == ["far"]
    open_collection().insert(make_titled_vector_df(spark, ("near", [8.0])))
    assert search_titles() == search_titles() == ["near", "far"]
    open_collection().create(replace=True, dimension=1)
    open_collection().insert(make_titled_vector_df(spark, ("new", [0.0])))
    assert search_titles() == ["new"]
