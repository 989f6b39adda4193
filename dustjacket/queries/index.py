"""Queries over the vector collection and the approximate indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dustjacket.operators.collection import LOADED
from dustjacket.operators.ivf import IvfIndex
from dustjacket.operators.neighbours import as_queries
from dustjacket.plans import indexing
from dustjacket.queries import inputs
from dustjacket.sources.scratch import scratch_path
from dustjacket.sources.tables import read_table


def setup_vector_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Load the corpus into a collection, then recreate the collection and describe its schema."""
    collection = inputs.new_collection(spark)
    collection.create(replace=True)
    indexing.insert_within_limits(collection, inputs.corpus(spark, folder, spread=True))
    rows_dropped = (
        lit(collection.create(replace=True)).cast("bigint").alias("rows_dropped")
    )
    fields = indexing.describe_collection(collection)
    return fields.select(*fields.columns[:-1], rows_dropped, "rows_now")


def load_vector_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV export into a new collection and return each row's load status."""
    export = inputs.round_trip_export(spark, folder)
    collection = inputs.new_collection(spark)
    collection.create(extra_fields=[export.schema["export_id"]])
    rejected = indexing.load_export(collection, export, scratch_path(spark, "load"))
    loaded = collection.rows().select(
        "export_id", lit(LOADED).alias("status"), "id", "title", "image_embedding"
    )
    return loaded.unionByName(
        rejected.select("export_id", "status"), allowMissingColumns=True
    )


def search_index_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Search the collection's index for each sentence's three approximate nearest covers."""
    corpus = inputs.corpus(spark, folder, spread=True)
    collection = inputs.new_collection(spark)
    collection.create(extra_fields=[corpus.schema["cover_id"]])
    indexing.insert_within_limits(collection, corpus)
    sentences = read_table(spark, folder, "query_sentences")
    encoder = inputs.text_encoder(spark, folder)
    hits = indexing.search_titles(collection, sentences, encoder, id_column="cover_id")
    return hits.withColumnRenamed("ids", "cover_ids")


def train_ivf_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Train IVF centroids and report each cell's size, dispersion and representative cover."""
    return indexing.train_centroids(
        inputs.corpus(spark, folder), scratch_path(spark, "centroids")
    )


def build_ivf_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the IVF index and return each cover's cell and squared distance to its centroid."""
    index_rows = inputs.build_cover_index(spark, folder).rows()
    return index_rows.select(col("id").alias("cover_id"), "cell", "sq_distance")


def append_to_ivf_index(spark: SparkSession, folder: str) -> DataFrame:
    """Append the export to the index and report existing and new rows per cell."""
    export = inputs.load_exported_vectors(spark, folder)
    index = inputs.build_cover_index(spark, folder)
    index.append(indexing.select_indexable_rows(export, "export_id"), batch="export")
    return indexing.compute_cell_growth(index, batch="export")


def rebuild_ivf_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the export, append the corpus and describe the cells before and after a rebuild."""
    corpus = indexing.select_indexable_rows(inputs.corpus(spark, folder))
    path = scratch_path(spark, "index")
    export = indexing.select_indexable_rows(
        inputs.load_exported_vectors(spark, folder), "export_id"
    )
    old_index = IvfIndex(spark, path).build(export, "export")
    if old_index.cells:
        old_index.append(corpus, "corpus")
        old_index.rebuild()
    else:
        old_index.rebuild(rows=corpus.withColumn("batch", lit("corpus")))
    cells_before, cells_after = (
        indexing.describe_cells(index).select(lit(generation).alias("generation"), "*")
        for generation, index in (("old", old_index), ("new", IvfIndex(spark, path)))
    )
    return cells_before.union(cells_after)


def ivf_knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Search the IVF index for each exported vector's three approximate nearest covers."""
    export = inputs.load_exported_vectors(spark, folder)
    queries = as_queries(export, "export_id", vector="image_embedding")
    return indexing.as_cover_hits(
        inputs.build_cover_index(spark, folder).search(queries)
    )


def ivf_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall and rows scanned for each query vector as more cells are probed."""
    curve = indexing.compute_recall_curve(
        inputs.build_cover_index(spark, folder), inputs.probes(spark, folder)
    )
    return curve.withColumnRenamed("ids", "cover_ids")


def similar_covers(spark: SparkSession, folder: str) -> DataFrame:
    """Find four similar covers from other titles for each cover."""
    return indexing.find_similar_covers(inputs.corpus(spark, folder))


def compressed_index_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search a compressed index for each query vector's three approximate nearest covers."""
    corpus = inputs.corpus(spark, folder)
    codes = indexing.write_codes(corpus, scratch_path(spark, "codes"))
    return indexing.search_compressed(inputs.probes(spark, folder), codes, corpus)
