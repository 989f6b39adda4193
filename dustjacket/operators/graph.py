"""Connected components and pointer chain resolution in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, so losing an executor only requires
recomputing part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    struct,
    try_add,
    when,
)

from dustjacket.operators.joins import lookup_join
from dustjacket.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    The input edges and the result both have ``node`` and ``parent`` columns. The minimum node of a
    component has no row of its own.

    Alternates the large-star and small-star operations from Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014, until every component is a star rooted at its minimum node.
    """
    edges = materialize(_orient_edges(edges).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges).distinct(), "links")
        edges = materialize(_small_star(edges).distinct(), "links")
    return edges


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its chain using pointer jumping (path doubling).

    Each row is a path of ``hops`` steps from ``node`` to ``target``. Its ``outcome`` is null if the
    target is also a node in the table. Rows whose outcome remains null lead into a cycle.
    """
    is_unresolved = col("outcome").isNull()
    paths_df, metrics = materialize_with_metrics(
        pointers, "walks", open=count_if(is_unresolved)
    )
    while metrics["open"]:
        next_hop_df = paths_df.select(
            col("node").alias("target"),
            struct("target", "hops", "outcome").alias("onward"),
        )
        extended_df = lookup_join(
            paths_df.filter(is_unresolved), next_hop_df, "target"
        ).select(
            "node",
            "onward.target",
            # In a cycle the hop count keeps doubling and may overflow, but it is never used.
            try_add("hops", "onward.hops").alias("hops"),
            "onward.outcome",
        )
        previous_metrics = metrics
        paths_df, metrics = materialize_with_metrics(
            paths_df.filter(~is_unresolved).unionByName(extended_df),
            "walks",
            open=count_if(is_unresolved),
        )
        # Each iteration resolves at least one acyclic path, so no progress means only cycles remain.
        if metrics == previous_metrics:
            break
    return paths_df


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from its larger endpoint to its smaller one."""
    return edges.filter(col("node") != col("parent")).select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return not degrees_df.filter((col("is_child") == 1) & (col("links") > 1)).count()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to that node's minimum parent."""
    joined_df = lookup_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined_df = lookup_join(edges, _min_parents(edges), "node")
    return joined_df.select(child.alias("node"), col("least").alias("parent"))
