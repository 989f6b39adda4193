"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using DataFrame functions.

A source whose target is 1.4 times its size contributes one guaranteed copy of each document. The
remaining 0.4 comes from fixed-size samples stratified by document length band. Within a band,
documents are ranked by random odds divided by inclusion odds, and the lowest ranks are selected.
Fixing the sample size per band keeps the word count near the target when lengths vary widely.

The plan is computed from a narrow table of four numbers per document and yields one cutoff per
band. Documents are compared with their cutoff in place, and no source or band is sorted in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    map_from_arrays,
    nanvl,
    regexp_count,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from dustjacket.functions.columns import ColumnOrName, as_column
from dustjacket.llm.sampling import hash_uniform
from dustjacket.llm.tasks import pack_columns, unpack_columns
from dustjacket.operators.joins import skew_safe_join
from dustjacket.operators.ranking import add_row_index
from dustjacket.sources.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_BANDS_PER_DOUBLING = 4
_STRATUM = ("source_key", "band")
_MIN_PRIORITY = 1e-9
_MAX_PRIORITY = 1e18


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.5,
    max_copies: int = 2,
    priority: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the document's ``copies``.

    Sizes are whitespace-delimited word counts. A budget of ``total_share`` times the corpus size
    is split between sources by ``weights``: either a mapping by source name (unlisted sources get
    0), or a list cycled over the sources in code point order, nulls last. Targets are capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources.

    Among documents of similar length, the probability of an extra copy is proportional to
    ``priority``, which defaults to the size. Null and non-positive priorities rank last.

    A null source is treated as a separate source. Null and empty texts have size 0, and a source
    with no words has target 0 and no copies. Sampling is deterministic given ``seed``, ``doc_id``
    (null is a valid id) and the text. Duplicate rows tie, and ties at the cutoff are broken so
    that the sample size is not exceeded.
    """
    size = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    sized_docs = pack_columns(
        docs,
        "source",
        size.alias("size"),
        hash_uniform(lit(seed), "doc_id", "text").alias("draw"),
        *([] if priority is None else [as_column(priority).alias("priority")]),
    )
    raw_priority = nanvl(
        col("size" if priority is None else "priority").cast("double"), lit(0.0)
    )
    clamped_priority = least(
        greatest(raw_priority, lit(_MIN_PRIORITY)), lit(_MAX_PRIORITY)
    )
    sized_docs = sized_docs.withColumn("priority", clamped_priority)

    units = _assign_strata(materialize(sized_docs.drop("doc"), "sizes"))
    sources = _with_targets(
        _compute_source_weights(units, weights), total_share, max_copies
    )
    strata = materialize(_allocate_samples(units, sources), "strata")
    cutoffs, metrics = materialize_with_metrics(
        _compute_cutoffs(units, strata), "cutoffs", overfull=bool_or("overfull")
    )
    plan = strata.join(cutoffs, list(_STRATUM), "left")

    planned = skew_safe_join(_assign_strata(sized_docs), plan, _STRATUM)
    planned = planned.withColumn(
        "drawn", (_sampling_rank() <= col("cutoff")).eqNullSafe(True)
    )
    if metrics["overfull"]:
        planned = _break_ties(planned)
    copies = (col("certain") + col("drawn").cast("int")).alias("copies")
    return unpack_columns(
        planned.select("doc", "size", "source_size", "target", copies)
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate each row, unchanged, by the ``copies`` that ``plan_mix`` assigns with ``options``."""
    packed = docs.withColumn("row", struct("*"))
    planned = plan_mix(packed, weights, **options)
    return planned.select(inline(array_repeat("row", col("copies"))))


def _assign_strata(units: DataFrame) -> DataFrame:
    band = floor(_BANDS_PER_DOUBLING * log2(col("size") + 1))
    return units.withColumns({"source_key": _source_key(), "band": band})


def _source_key() -> Column:
    return xxhash64("source", isnull("source"))


def _compute_source_weights(units: DataFrame, weights: Weights) -> DataFrame:
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            coalesce(try_element_at(weight_map, "source"), lit(0.0))
        )
    else:
        sources = add_row_index(sources, [asc_nulls_last("source")], "position")
        weight = lit([float(weight) for weight in weights])[
            col("position") % len(weights)
        ]
    weighted = sources.withColumns({"source_key": _source_key(), "weight": weight})
    return materialize(
        weighted.select("source_key", "source_size", "weight"), "sources"
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, (total_share * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _allocate_samples(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each stratum's guaranteed copies (``certain``) and ``sample_size`` for the remainder.

    Sample sizes are rounded from the longest band to the shortest, carrying the accumulated
    rounding error (in words) into the next band. A source has at most 125 bands.
    """
    strata = units.groupBy(*_STRATUM).agg(
        F.count("*").alias("members"),
        F.sum("size").alias("words"),
        F.sum("priority").alias("priorities"),
        (F.sum(col("priority") * col("size")) / F.sum("priority")).alias(
            "words_per_draw"
        ),
    )
    bands = sort_array(collect_list(struct(*strata.columns[1:])), asc=False)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))

    def allocate_band(acc: Column, band: Column) -> Column:
        target_words = acc.owed + (rate - floor(rate)) * band.words
        draws = F.round(try_divide(target_words, band.words_per_draw))
        count = least(greatest(draws, lit(0)), band.members).cast("long")
        carry = target_words - least(count * band.words_per_draw, band.words)
        return struct(
            carry.alias("owed"), array_append(acc.counts, count).alias("counts")
        )

    initial = struct(
        lit(0.0).alias("owed"), array().cast("array<long>").alias("counts")
    )
    allocated = (
        strata.groupBy("source_key")
        .agg(bands.alias("bands"))
        .join(sources, "source_key")
        .withColumn("sample_size", aggregate("bands", initial, allocate_band).counts)
        .select(
            "source_key",
            "source_size",
            "target",
            floor(rate).cast("int").alias("certain"),
            inline(arrays_zip("bands", "sample_size")),
        )
    )
    return allocated.select(
        "*", "bands.band", "bands.members", "bands.priorities"
    ).drop("bands")


def _sampling_rank() -> Column:
    """Return random odds / inclusion odds: 0 if inclusion is certain, null if the sample is empty."""
    inclusion_prob = col("sample_size") * col("priority") / col("priorities")
    random_odds = col("draw") / (1 - col("draw"))
    return try_divide(
        random_odds * greatest(1 - inclusion_prob, lit(0.0)), inclusion_prob
    )


def _compute_cutoffs(units: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute each stratum's ``cutoff``, the largest rank included in its sample.

    ``room`` is the number of sample slots left at that rank, and ``overfull`` flags ties that
    exceed it. The N ranks of a stratum are counted in about sqrt(N) equal-frequency bins, and only
    the bin containing the cutoff is sorted.
    """
    ranked = skew_safe_join(
        units, strata.filter(col("sample_size") > 0), _STRATUM, "inner"
    )
    mean_odds = col("sample_size") / (col("members") - col("sample_size") + 1)
    quantile = 1 - 1 / (1 + col("rank") * mean_odds)
    ranked = ranked.withColumn("rank", _sampling_rank())
    ranked = ranked.withColumn("bin", floor(quantile * sqrt("members")))

    cutoff_bins = _find_sample_boundary(ranked, "bin").drop("count")
    candidates = skew_safe_join(
        ranked.drop("sample_size"), cutoff_bins, [*_STRATUM, "bin"], "inner"
    )
    return _find_sample_boundary(candidates, "rank").select(
        *_STRATUM,
        col("rank").alias("cutoff"),
        col("sample_size").alias("room"),
        (col("count") > col("sample_size")).alias("overfull"),
    )


def _find_sample_boundary(ranked: DataFrame, order: str) -> DataFrame:
    """Find the ``order`` value where each stratum reaches its sample size, and the slots left there."""
    counts = ranked.groupBy(*_STRATUM, "sample_size", order).count()
    n_preceding = F.sum("count").over(
        Window.partitionBy(*_STRATUM).orderBy(order)
    ) - col("count")
    remaining = counts.withColumn("sample_size", col("sample_size") - n_preceding)
    return remaining.filter(col("sample_size").between(1, col("count")))


def _break_ties(planned: DataFrame) -> DataFrame:
    """Break ties at ``overfull`` cutoffs so that no stratum exceeds its sample size.

    Tied rows are ordered by content hash, then by input partition id to limit skew from duplicates.
    """
    is_tied = (col("overfull") & (_sampling_rank() == col("cutoff"))).eqNullSafe(True)
    sort_keys = {
        "content": xxhash64(col("doc").cast("string")),
        "origin": spark_partition_id(),
    }
    tied = materialize(planned.filter(is_tied).withColumns(sort_keys), "ties")
    tied = add_row_index(tied, [*_STRATUM, *sort_keys], "position")
    stratum_offsets = tied.groupBy(*_STRATUM).agg(F.min("position").alias("first"))
    within_quota = col("position") - col("first") < col("room")
    resolved = skew_safe_join(tied, stratum_offsets, _STRATUM).withColumn(
        "drawn", within_quota
    )
    return planned.filter(~is_tied).union(resolved.select(*planned.columns))
