"""Detect benchmark contamination in a corpus using Wu-Manber multi-pattern search.

The search tables are broadcast, so the corpus is scanned without a shuffle. Hashes only select
candidates: every reported match is verified byte for byte.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from dustjacket.functions.columns import evaluate_once
from dustjacket.llm.kernels.wu_manber import WindowSearch
from dustjacket.llm.tasks import (
    to_utf8_bytes,
    broadcast_model,
    pack_columns,
    apply_text_kernel,
    unpack_columns,
)
from dustjacket.sources.scratch import materialize

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 32 << 20


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every
    n-gram of ``window`` words in a benchmark item (``item_id``, ``text``) is a search pattern;
    shorter items are matched in full. ``hit_words`` holds the zero-based positions of the words
    covered by any match. ``item_ids`` holds the distinct matching item ids, sorted as strings.

    Null and empty texts have no words, so they never match. Long texts are not truncated, and
    duplicate documents each get a result. Benchmark rows with the same id count as one item, and a
    null id is reported as the empty string. An empty benchmark produces no matches.

    A benchmark larger than ``bytes_per_pass`` is too large for one broadcast. It is split into
    partitions of about that size, each of which requires one pass over the documents.
    """
    hits_df = pack_columns(docs)
    array_cols = ("hit_words", "item_ids")
    for pass_idx, items in enumerate(
        _iter_benchmark_partitions(benchmark, bytes_per_pass)
    ):
        search_col = evaluate_once(_search(docs.sparkSession, items, window)).alias(
            "new"
        )
        if pass_idx == 0:
            hits_df = hits_df.select("doc", search_col).select("doc", "new.*")
        else:
            merged_cols = (
                array_union(name, f"new.{name}").alias(name) for name in array_cols
            )
            hits_df = (
                materialize(hits_df, "hits")
                .select("*", search_col)
                .select("doc", "n_words", *merged_cols)
            )
    return unpack_columns(
        hits_df.withColumns({name: sort_array(name) for name in array_cols})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``find_benchmark_overlap`` finds a match, leaving the rest unchanged."""
    hits_df = find_benchmark_overlap(
        pack_columns(docs, "text").toDF("row", "text"), benchmark, window
    )
    return hits_df.filter(size("hit_words") == 0).select("row.*")


def _iter_benchmark_partitions(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[pa.Table]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = (
        benchmark.select(item_id, "text").filter(col("text").isNotNull()).distinct()
    )
    total_bytes = items_df.agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    ).first()[0]
    n_partitions = math.ceil((total_bytes or 1) / max_bytes)
    for partition in range(n_partitions):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition
        ).toArrow()


def _search(spark: SparkSession, items: pa.Table, window: int) -> Column:
    benchmark_ids = items["item_id"].combine_chunks()
    broadcast_tables = broadcast_model(
        spark, (WindowSearch(to_utf8_bytes(items["text"]), window), benchmark_ids)
    )

    def search(texts: list[bytes]) -> dict:
        searcher, item_ids = broadcast_tables.value
        n_words, hit_words, matched_items = searcher.search(texts)
        offsets = matched_items.offsets.astype(np.int32)
        return {
            "n_words": n_words,
            "hit_words": hit_words.to_arrow(),
            "item_ids": pa.ListArray.from_arrays(
                offsets, item_ids.take(matched_items.values)
            ),
        }

    schema = "n_words long, hit_words array<long>, item_ids array<string>"
    return apply_text_kernel(search, schema, "doc.text")
