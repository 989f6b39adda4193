"""Jobs that load, search and inspect the vector collection and the inverted-file (IVF) index."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
)

from dustjacket.kernels.metrics import SQUARED_DISTANCE
from dustjacket.operators.collection import LOADED, VectorCollection
from dustjacket.operators.ivf import DEFAULT_PROBES, Cells, IvfIndex
from dustjacket.operators.kmeans import DEFAULT_CELLS
from dustjacket.operators.neighbours import (
    as_corpus,
    collect_in_rank_order,
    nearest,
    get_query_keys,
    format_titles,
)
from dustjacket.operators.quantized import quantize, search_codes
from dustjacket.operators.ranking import top_k
from dustjacket.operators.self_join import HierarchyConfig, knn_self_join
from dustjacket.operators.text_encoder import TextEncoder
from dustjacket.plans.search import build_sentence_queries
from dustjacket.sources.quarantine import write_with_quarantine
from dustjacket.sources.scratch import checkpoint
from dustjacket.sources.stored import write_table
from dustjacket.sources.vector_files import with_parsed_vectors

PROBE_LEVELS = (1, 2, 4, 8, 16, 32, DEFAULT_CELLS)


def select_indexable_rows(corpus: DataFrame, id_column: str = "cover_id") -> DataFrame:
    """Return ``id`` and ``vector`` for the rows with a valid vector."""
    return as_corpus(corpus, col(id_column).alias("id"))


def describe_collection(collection: VectorCollection) -> DataFrame:
    """Return each schema field's limits and index settings, with the row count in ``rows_now``."""
    rows = collection.rows()
    fields = (
        struct(
            lit(field.name).alias("field_name"),
            lit(field.dataType.simpleString()).alias("field_type"),
            lit(field.metadata.get("size_limit")).cast("int").alias("size_limit"),
            lit(field.metadata.get("auto_key", False)).alias("auto_key"),
            lit(field.metadata.get("index_metric"))
            .cast("string")
            .alias("index_metric"),
            lit(field.metadata.get("index_cells")).cast("int").alias("index_cells"),
        )
        for field in rows.schema
    )
    return rows.agg(count("*").alias("rows_now")).select(
        inline(array(*fields)), "rows_now"
    )


def insert_within_limits(collection: VectorCollection, corpus: DataFrame) -> None:
    """Insert the corpus rows that are within the collection's limits."""
    collection.insert(corpus.filter(collection.verdict() == LOADED))


def load_export(
    collection: VectorCollection, export: DataFrame, staging_dir: str
) -> DataFrame:
    """Insert the valid exported rows and return the rejected rows with their ``status``.

    All rows are first written to the new directory ``staging_dir``, where rejected rows remain
    quarantined.
    """
    validated = with_parsed_vectors(export).withColumn("status", collection.verdict())
    is_valid = col("status") == LOADED
    validated = validated.withColumn(
        "image_embedding_str", when(~is_valid, col("image_embedding_str"))
    )
    accepted, rejected = write_with_quarantine(validated, is_valid, staging_dir)
    collection.insert(accepted)
    return rejected


def search_titles(
    collection: VectorCollection,
    sentences: DataFrame,
    encoder: TextEncoder,
    k: int = 3,
    probes: int = DEFAULT_PROBES,
    id_column: str = "id",
) -> DataFrame:
    """Return the nearest neighbours' ``ids`` and concatenated ``titles`` for each ``query_id``."""
    queries = build_sentence_queries(sentences, encoder)
    hits = collection.search(queries, k, probes, columns=(id_column, "title"))
    hits_by_query = hits.groupBy("query_id").agg(
        collect_in_rank_order(id_column).alias("ids"),
        collect_in_rank_order("title").alias("titles"),
    )
    return sentences.join(hits_by_query, "query_id", "left").select(
        "query_id",
        coalesce("ids", array()).alias("ids"),
        format_titles(col("titles")).alias("titles"),
    )


def train_centroids(
    corpus: DataFrame, output: str, max_cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Train and store centroids with their cell size, squared distance sum and nearest cover."""
    rows = checkpoint(select_indexable_rows(corpus))
    cells = Cells.learn(rows, max_cells)
    cell_stats = (
        cells.assign(rows)
        .groupBy("cell")
        .agg(
            count("*").alias("members"),
            F.sum("sq_distance").alias("sq_distance_sum"),
            min_by("id", struct("sq_distance", "id")).alias("nearest_cover_id"),
        )
    )
    return write_table(cells.to_frame().join(cell_stats, "cell"), output).drop("shelf")


def compute_cell_growth(index: IvfIndex, batch: str) -> DataFrame:
    """Count each centroid's rows from ``batch`` (``new_rows``) and other batches (``old_rows``)."""
    is_new = col("batch") == batch
    counts = (
        index.rows()
        .groupBy("cell")
        .agg(count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows"))
    )
    return index.cells.to_frame().select("cell", "centroid").join(counts, "cell")


def describe_cells(index: IvfIndex) -> DataFrame:
    """Return each centroid with its row count (``members``) and ``sq_distance_sum``."""
    totals = (
        index.rows()
        .groupBy("cell")
        .agg(count("*").alias("members"), F.sum("sq_distance").alias("sq_distance_sum"))
    )
    return index.cells.to_frame().select("cell", "centroid").join(totals, "cell")


def compute_recall_curve(
    index: IvfIndex,
    queries: DataFrame,
    k: int = 3,
    probe_levels: Sequence[int] = PROBE_LEVELS,
) -> DataFrame:
    """Return the rows ``scanned``, result ``ids`` and ``recall`` for each query and ``nprobe``.

    Each query's cells are split into disjoint probe ranges: the cells added by each level, plus
    those beyond the last level. Each range is searched once, so a single scan yields the results
    for every level as well as the ground truth.
    """
    keys = get_query_keys(queries)
    level_keys = [*keys, "nprobe"]
    boundaries = sorted({0, *probe_levels, max(*probe_levels, len(index.cells))})
    probe_ranges = checkpoint(
        _split_into_probe_ranges(index.cells.probe(queries, boundaries[-1]), boundaries)
    )
    # A probe range contributes to its own level and all higher ones.
    nprobe = explode(F.filter(lit(boundaries), lambda level: level >= col("ring")))

    rows = index.rows().select("id", "vector", "cell", "shelf")
    range_hits = nearest(probe_ranges, rows, k, SQUARED_DISTANCE, ties=["id"])
    hits_by_level = checkpoint(
        top_k(range_hits.withColumn("nprobe", nprobe), level_keys, ["score", "id"], k)
        .groupBy(*level_keys)
        .agg(
            collect_in_rank_order("id").alias("ids"),
            collect_in_rank_order("score").alias("distances"),
        )
    )
    exact_hits = hits_by_level.filter(col("nprobe") == boundaries[-1])
    ground_truth = exact_hits.select(*keys, col("distances").alias("truth"))
    # Cell sizes are safe to broadcast: there is one row per cell and the cell count is bounded.
    scan_counts = (
        probe_ranges.withColumn("cell", explode("cells"))
        .join(broadcast(rows.groupBy("cell").count()), "cell")
        .withColumn("nprobe", nprobe)
        .groupBy(*level_keys)
        .agg(F.sum("count").alias("scanned"))
    )
    true_positives = F.filter(
        "distances", lambda distance: distance <= array_max("truth")
    )
    return (
        hits_by_level.filter(col("nprobe").isin(*probe_levels))
        .join(scan_counts, level_keys)
        .join(ground_truth, keys)
        .select(
            *level_keys,
            "scanned",
            "ids",
            (size(true_positives) / size("truth")).alias("recall"),
        )
    )


def find_similar_covers(
    corpus: DataFrame, k: int = 4, hierarchy: HierarchyConfig = HierarchyConfig()
) -> DataFrame:
    """Find each cover's neighbours among other titles: ``rank``, ``similar_id`` and ``cos_sim``."""
    rows = as_corpus(corpus, col("cover_id").alias("id"), col("title").alias("label"))
    return knn_self_join(rows, k, hierarchy).select(
        col("id").alias("cover_id"), "rank", "similar_id", col("score").alias("cos_sim")
    )


def write_codes(corpus: DataFrame, output: str) -> DataFrame:
    """Write the ``id`` and quantized ``code`` of every valid cover vector to a new table."""
    return write_table(
        select_indexable_rows(corpus).select("id", quantize("vector").alias("code")),
        output,
    )


def search_compressed(
    queries: DataFrame, codes: DataFrame, corpus: DataFrame, k: int = 3
) -> DataFrame:
    """Search the quantized codes and return the nearest covers with their exact ``sq_distance``."""
    vectors = corpus.select(
        col("cover_id").alias("id"), col("image_embedding").alias("vector")
    )
    return as_cover_hits(search_codes(queries, codes, vectors, k))


def as_cover_hits(hits: DataFrame) -> DataFrame:
    """Format hits from a search over ``select_indexable_rows`` output.

    The last three columns are ``rank``, ``cover_id`` and ``sq_distance``.
    """
    keys = [name for name in hits.columns if name not in ("rank", "id", "score")]
    ordered = hits.select(*keys, "rank", "id", "score")
    return ordered.withColumnsRenamed({"id": "cover_id", "score": "sq_distance"})


def _split_into_probe_ranges(
    probe_queries: DataFrame, boundaries: Sequence[int]
) -> DataFrame:
    """Split each query's cells at ``boundaries``, with each range's upper bound in ``ring``."""
    ranges = (
        struct(
            lit(end).alias("ring"),
            *(
                F.slice(name, start + 1, end - start).alias(name)
                for name in ("cells", "shelves")
            ),
        )
        for start, end in pairwise(boundaries)
    )
    return probe_queries.select(
        *get_query_keys(probe_queries), "query_vector", inline(array(*ranges))
    )
