"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Given the document-shingle incidence matrix A, the product A @ A.T contains all intersection sizes.
Nearly all of them fall below the similarity threshold t and can be pruned using set size bounds:

1. Row pruning. A set of n shingles needs an overlap of t * n. One pass over the column blocks of A
   counts the shingles each set shares with any other, and drops sets below that bound. Identical
   sets are deduplicated into one row.
2. Prefix filtering. With shingles sorted by ascending frequency, two linked sets must share one of
   their first n - t * n + 1 shingles. Boilerplate alone therefore generates no candidate pairs.
3. Tiling. Similar rows are grouped into blocks of bounded size. Two blocks are multiplied only if
   they share prefix shingles, and only for the candidate rows. Each tile computes the overlaps,
   discards those below t / (1 + t) times the sum of the two set sizes, and emits a spanning forest
   and link counts instead of pairs.

Unless link counts are requested, each family of similar rows is first compared with its most
representative row, the leader. Rows that link to the leader are already connected and need no
pairwise comparison, which keeps the cost linear for very large groups of near-duplicates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dustjacket.llm.kernels import incidence
from dustjacket.llm.kernels.ragged import Ragged
from dustjacket.llm.tasks import (
    add_fields,
    pack_columns,
    apply_text_kernel,
    iter_text_batches,
)
from dustjacket.operators.graph import connected_components
from dustjacket.operators.joins import skew_safe_join, lookup_join
from dustjacket.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
MIN_PERCENT = 75
ROWS_PER_BLOCK = 1024

_FINGERPRINT = ["high", "low"]
# When sizing row blocks, a row with more shingles than this counts as multiple rows.
_SHINGLES_PER_ROW = 512
_ENTRIES_PER_COLUMN_BLOCK = 1 << 22
_TRANSPOSED_BYTES_AT_ONCE = 4 << 20


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    count_links: bool = False,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Each text is split on whitespace, ASCII-lowercased and converted to a set of ``width``-word
    shingles; a shorter text yields one shingle. Two rows are linked if their Jaccard similarity is
    at least ``percent`` percent. ``component_id`` is the minimum ``doc_id`` in the connected
    component, and ``n_links`` is the number of other rows linked directly. Counting links is
    quadratic in the size of the largest near-duplicate group; exact duplicates add no cost.

    Null, empty and blank texts have no shingles and no links. Long texts are not truncated.
    Duplicate rows are linked like any identical texts, but sharing an id does not link rows. A null
    id is used as ``component_id`` only if the component has no other id. Other columns are ignored.
    """
    components = _assign_components(docs, width, percent, count_links, rows_per_block)
    component_id = col("first.doc_id").alias("component_id")
    return components.select(
        "doc_id", "n_shingles", component_id, *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each of the ``jaccard_components``, unchanged.

    Ties are broken by a hash of the text. Rows without words are never treated as duplicates.
    """
    components = _assign_components(docs, width, percent, False, ROWS_PER_BLOCK)
    is_first = col("row_key") == col("first.row_key")
    duplicate_keys = (
        components.filter(col("n_shingles") > 0)
        .groupBy("row_key")
        .agg(bool_or(is_first).alias("stays"), count("*").alias("rows"))
        .filter(~col("stays") | (col("rows") > 1))
    )
    flagged = skew_safe_join(pack_columns(docs, _row_key()), duplicate_keys, "row_key")
    deduplicated = flagged.filter("stays").dropDuplicates(["row_key"])
    return flagged.filter(isnull("stays")).unionByName(deduplicated).select("doc.*")


def _assign_components(
    docs: DataFrame, width: int, percent: int, count_links: bool, rows_per_block: int
) -> DataFrame:
    """Label each row with the ``first`` row of its connected component."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    texts = docs.select("doc_id", _row_key(), "text")
    sets, metrics = materialize_with_metrics(
        add_fields(texts, _summarize_shingles(width)).drop("text"),
        "sets",
        shingles=F.sum("n_shingles"),
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    distinct_sets = (
        sets.filter(col("n_shingles") > 0)
        .groupBy(*_FINGERPRINT, "n_shingles")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
    )
    can_link = 100 * col("shared") >= percent * col("n_shingles")
    candidates = materialize(
        distinct_sets.join(
            _estimate_shared_shingles(texts, width, metrics["shingles"] or 0),
            "high",
            "left",
        )
        .filter(can_link | (col("copies") > 1))
        .withColumn("set_id", monotonically_increasing_id()),
        "involved",
    )
    matrix = _build_incidence_matrix(texts, candidates.filter(can_link), width)
    nodes = _find_connected_sets(matrix, percent, count_links, rows_per_block)

    set_roots = candidates.join(nodes, "set_id", "left").select(
        *_FINGERPRINT,
        "first",
        coalesce("root", "set_id").alias("root"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    set_roots = materialize(set_roots, "roots")
    first_rows = set_roots.groupBy("root").agg(F.min("first").alias("first"))
    components = skew_safe_join(
        sets, skew_safe_join(set_roots.drop("first"), first_rows, "root"), _FINGERPRINT
    )
    return components.withColumn("first", coalesce("first", sort_key)).fillna(
        0, "n_links"
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _summarize_shingles(width: int, with_shingles: bool = False) -> Column:
    """Compute the size and fingerprint of each text's shingle set, optionally including the set."""

    def summarize_batch(texts: list[bytes]) -> dict:
        sets = incidence.shingle_sets(texts, width)
        fields = dict(
            zip(_FINGERPRINT, incidence.fingerprint_sets(sets)), n_shingles=sets.lengths
        )
        if with_shingles:
            fields["shingles"] = Ragged(
                sets.values.view(np.int64), sets.offsets
            ).to_arrow()
        return fields

    shingles_ddl = ", shingles array<long>" if with_shingles else ""
    return apply_text_kernel(
        summarize_batch, f"high long, low long, n_shingles long{shingles_ddl}"
    )


def _estimate_shared_shingles(
    texts: DataFrame, width: int, n_entries: int
) -> DataFrame:
    """Return an upper bound on each set's shared shingles, keyed by its fingerprint's high half."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_entries / _ENTRIES_PER_COLUMN_BLOCK), parallelism)

    def transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_batch in iter_text_batches(
                batch["text"], _TRANSPOSED_BYTES_AT_ONCE
            ):
                sets = incidence.shingle_sets(text_batch, width)
                yield incidence.split_column_blocks(
                    sets, incidence.fingerprint_sets(sets)[0], n_blocks
                )

    def count_shared(block: pa.Table) -> pa.Table:
        return incidence.count_shared(block, n_blocks)

    return (
        texts.select("text")
        .mapInArrow(transpose, incidence.COLUMN_BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            count_shared, "block long, owners array<long>, shared array<long>"
        )
        .groupBy("block")
        .applyInArrow(incidence.total_shared, "owner long, shared long")
        .withColumnRenamed("owner", "high")
    )


def _build_incidence_matrix(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Build the rows of A for the candidate sets, with ``set_id``, ``copies`` and ``shingles``."""
    candidate_keys = candidates.select(
        "first.row_key", "set_id", "copies", col("low").alias("expected")
    )
    candidate_texts = skew_safe_join(texts, candidate_keys, "row_key", "inner").drop(
        "doc_id", "row_key"
    )
    rows = add_fields(
        candidate_texts.distinct(), _summarize_shingles(width, with_shingles=True)
    )
    rows = rows.filter(col("low") == col("expected"))
    return materialize(
        rows.select("set_id", "copies", "n_shingles", "shingles"), "matrix"
    )


def _find_connected_sets(
    matrix: DataFrame, percent: int, count_links: bool, rows_per_block: int
) -> DataFrame:
    """Return each ``set_id`` with the ``root`` of its connected component and its ``n_links``."""
    rows = _with_prefixes(matrix, percent)
    if count_links:
        rows = rows.withColumn("leader", lit(None).cast("long"))
    else:
        rows = rows.join(
            _find_leader_matches(rows, matrix, percent, rows_per_block),
            "set_id",
            "left",
        )
    # Collapse the sets that match a leader into one graph node and give them a separate family.
    family = 2 * col("family") + isnotnull("leader").cast("long")
    rows = rows.withColumns({"node": coalesce("leader", "set_id"), "family": family})
    rows = materialize(rows, "families")

    tile_assignments = _replicate_to_tiles(
        _assign_blocks(rows, rows_per_block), percent
    )
    links = materialize(_multiply(tile_assignments, matrix, percent), "tile-links")
    roots = connected_components(links.select("node", "parent"))
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    set_roots = skew_safe_join(rows.select("set_id", "node"), roots, "node").join(
        link_counts, "set_id", "left"
    )
    return set_roots.select(
        "set_id", coalesce("parent", "node").alias("root"), "n_links"
    )


def _with_prefixes(matrix: DataFrame, percent: int) -> DataFrame:
    """Compute each row's ``prefix`` of shared shingles, its ``family`` and its shingle ``rarity``.

    Each shingle votes for the minimum ``set_id`` containing it, and a row's median vote is its
    family, so near-duplicates tend to share one. Families only affect blocking efficiency, never
    which links are found.
    """
    entries = matrix.select(
        "set_id", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("vote")
    )
    shingle_stats = materialize(shingle_stats.filter(col("holders") > 1), "columns")
    shingle_counts = shingle_stats.select("shingle", col("holders").alias("count"))
    rows = (
        lookup_join(
            entries, shingle_stats, "shingle", "inner", key_counts=shingle_counts
        )
        .groupBy("set_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("holders", "shingle", "vote"))).alias(
                "shared"
            ),
            count("*").alias("n_shared"),
            F.sum(1 - 1 / col("holders")).alias("commonness"),
        )
    )
    overlap_slack = col("n_shared") - expr(f"(n_shingles * {percent} + 99) div 100")
    prefixes = rows.filter(overlap_slack >= 0).select(
        "set_id",
        "n_shingles",
        "n_shared",
        F.slice("shared.shingle", 1, (overlap_slack + 1).cast("int")).alias("prefix"),
        sort_array("shared.vote")[expr("n_shared div 2")].alias("family"),
        (1 - col("commonness") / col("n_shingles")).alias("rarity"),
    )
    return materialize(prefixes, "prefixes")


def _assign_blocks(rows: DataFrame, rows_per_block: int) -> DataFrame:
    """Add each row's ``block`` and its family's block count (``blocks``) and leader (``typical``)."""
    weighted_size = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_ROW))
    families = rows.groupBy("family").agg(
        least(ceil(weighted_size / rows_per_block), count("*")).alias("blocks"),
        min_by("set_id", struct("rarity", "set_id")).alias("typical"),
    )
    block = pmod(xxhash64("set_id"), "blocks")
    return skew_safe_join(rows, families, "family").withColumn("block", block)


def _find_leader_matches(
    rows: DataFrame, matrix: DataFrame, percent: int, rows_per_block: int
) -> DataFrame:
    """Find the sets that link to their family's most representative set, returned as ``leader``."""
    is_leader = col("set_id") == col("typical")
    blocks = when(is_leader, sequence(lit(0), col("blocks") - 1)).otherwise(
        array("block")
    )
    # Only the leader is replicated per block, so smaller blocks parallelize large families cheaply.
    tile_assignments = _assign_blocks(rows, math.ceil(rows_per_block / 8))
    tile_assignments = tile_assignments.withColumn("block", explode(blocks)).select(
        "set_id",
        col("typical").alias("node"),
        struct("family", "block").alias("tile"),
        is_leader.alias("on_left"),
        (~is_leader).alias("on_right"),
    )
    matches = _multiply(tile_assignments, matrix, percent)
    return matches.groupBy("set_id").agg(F.min("node").alias("leader"))


def _replicate_to_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Replicate each row to every tile where it may have a link.

    Uses positional filtering: the overlap of two sets is bounded by the number of shingles ``left``
    in either, starting at their first common shingle. Rows are checked against per-family
    aggregates, never against individual rows.
    """
    entries = rows.select("*", posexplode("prefix").alias("position", "shingle"))
    entries = entries.withColumn("left", col("n_shared") - col("position"))
    family_bounds = entries.groupBy(
        "shingle", col("family").alias("other"), col("blocks").alias("other_blocks")
    ).agg(F.max("left").alias("most_left"), F.min("n_shingles").alias("least_size"))

    min_size_sum = col("n_shingles") + col("least_size")
    can_link = (100 + percent) * least("left", "most_left") >= percent * min_size_sum
    is_connected = (col("family") == col("other")) & isnotnull("leader")
    candidate_blocks = (
        lookup_join(entries, family_bounds.hint("merge"), "shingle", "inner")
        .filter(can_link & ~is_connected)
        .select("set_id", "node", "family", "block", "other", "other_blocks")
        .distinct()
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
    )
    block_key = struct("family", "block")
    other_key = struct(col("other").alias("family"), col("other_block").alias("block"))
    return candidate_blocks.select(
        "set_id",
        "node",
        struct(least(block_key, other_key), greatest(block_key, other_key)).alias(
            "tile"
        ),
        (block_key <= other_key).alias("on_left"),
        (block_key >= other_key).alias("on_right"),
    )


def _multiply(
    tile_assignments: DataFrame, matrix: DataFrame, percent: int
) -> DataFrame:
    """Return one row per tile and linked set, with its local ``n_links`` and minimum reachable node."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        sets = Ragged.from_arrow(tile["shingles"])
        copies = np.asarray(tile["copies"])
        on_left = np.asarray(tile["on_left"])
        left = np.flatnonzero(on_left)
        right = np.flatnonzero(np.asarray(tile["on_right"]))
        overlaps = incidence.intersection_sizes(sets.take(left), sets.take(right))
        size_sums = sets.lengths[left, None] + sets.lengths[right]
        left_idx, right_idx = np.nonzero(
            (100 + percent) * overlaps >= percent * size_sums
        )
        edges = np.stack([left[left_idx], right[right_idx]])
        # Drop the mirrored pairs and self-pairs produced when a block is multiplied with itself.
        edges = edges[:, (edges[0] < edges[1]) | ~on_left[edges[1]]]

        n_links = np.bincount(
            edges.ravel(), copies[edges[::-1]].ravel(), len(sets)
        ).astype(np.int64)
        nodes, node_idx = np.unique(np.asarray(tile["node"]), return_inverse=True)
        parents = nodes[
            incidence.label_components(len(nodes), node_idx[edges])[node_idx]
        ]
        result = tile.select(["set_id", "node"]).append_column(
            "parent", pa.array(parents)
        )
        return result.append_column("n_links", pa.array(n_links)).filter(n_links > 0)

    tiles = tile_assignments.join(matrix.hint("merge"), "set_id").groupBy("tile")
    return tiles.applyInArrow(
        multiply_tile, "set_id long, node long, parent long, n_links long"
    )
