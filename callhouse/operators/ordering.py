"""Scalable ranking and running totals.

A window function sends each group to a single task. Here the rows are instead range-partitioned
evenly, regardless of group, and each partition only needs one offset from the preceding ones.
Range boundaries are sampled and can change on recomputation, so the partitions are materialized
before they are read twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from callhouse.storage.scratch import checkpointed, scratch_folder, materialize_parquet


def rank_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their rank in `place`; each task emits at most `n` rows."""
    return rank_single_partition(df.orderBy(*order).limit(n), order)


def rank_single_partition(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add each row's rank as `place`, using a single partition.

    Only for data that doesn't grow with call volume, such as days or labels.
    """
    return df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def rank_distributed(
    df: DataFrame, order: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's one-based rank in its `within` group as `place`.

    `order` must have no ties, and the `within` keys must be non-null.
    """
    observation = Observation()
    numbered = df.orderBy(*within, *order).withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    # Parquet column pruning allows counting rows per partition without rereading wide columns.
    partitioned = materialize_parquet(
        numbered.observe(observation, F.max("_slice").alias("last")),
        f"{scratch_folder(df.sparkSession, 'places')}/slices",
    )
    if not within and not observation.get["last"]:
        return partitioned.select(*df.columns, (F.col("_serial") + 1).alias("place"))

    # Row ids are consecutive within a partition, so adding an offset converts them to ranks.
    offsets = (
        partitioned.groupBy(*within, "_slice")
        .agg(F.count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(
            *within,
            "_slice",
            (_sum_preceding("_size", within) + 1 - F.col("_first")).alias("_shift"),
        )
    )
    # Without groups there is one offset per shuffle partition, which bounds the broadcast size.
    joined = partitioned.join(
        offsets if within else F.broadcast(offsets), [*within, "_slice"]
    )
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("place")
    )


def with_running_total(
    df: DataFrame,
    value: Column,
    output_col: str,
    order: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total of `value` for each non-null `within` group."""
    partitioned = checkpointed(
        df.repartitionByRange(*within, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offsets = (
        partitioned.groupBy(*within, "_slice")
        .agg(F.sum(value).alias("_sum"))
        .select(*within, "_slice", _sum_preceding("_sum", within).alias("_carried"))
    )
    running_window = (
        Window.partitionBy(*within, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.col("_carried") + F.sum(value).over(running_window)
    return partitioned.join(offsets, [*within, "_slice"]).select(
        *df.columns, total.alias(output_col)
    )


def _sum_preceding(column: str, within: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))
