"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in path length, the edge count never increases, and no step collects a
whole component or a node's neighbours in a single task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.operators.keys import skew_join
from callhouse.storage.scratch import scratch_folder, materialize_parquet


def connected_components(edges: DataFrame, node_count: int | None = None) -> DataFrame:
    """Map each `node` to its `root`, the minimum node of its component. Roots get no row.

    `edges` has two columns of the same orderable type; direction is ignored. `node_count` is an
    optional upper bound on the number of nodes, taken from an actual count.
    """
    src, dst = edges.columns
    directed_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    folder = scratch_folder(edges.sparkSession, "components")
    for iteration in count():
        # Materializing also resets the size estimates, which self-joins square in every iteration.
        directed_edges = materialize_parquet(
            directed_edges.distinct(), f"{folder}/{iteration}"
        )
        if _has_converged(directed_edges):
            return directed_edges
        directed_edges = _small_star(
            _large_star(directed_edges, node_count), node_count
        )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, node_count: int | None) -> DataFrame:
    """Redirect each node's incoming edges to its minimum neighbour."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_roots, "root", node_count, how="left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, node_count: int | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_join(edges, _min_root_per_node(edges), "node", node_count)
    return joined.select(source.alias("node"), F.col("least").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("uses") > 1)).isEmpty()
