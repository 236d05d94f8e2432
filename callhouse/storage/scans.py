"""Repartitioning helpers for scans dominated by CPU-bound regex processing."""

from collections.abc import Sequence
from itertools import islice
from math import ceil

from pyspark.sql import DataFrame

from callhouse.storage.folders import Folder

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20
# Amount of compressed transcript data that justifies a separate task.
TASK_BYTES = 128 * 2**10
# Inputs with at least this many scan tasks are never shuffled to increase parallelism.
TARGET_TASK_COUNT = 64
# Target bounds on the number of calls per task in `repartition_evenly`.
MIN_ROWS_PER_TASK = 500
MAX_ROWS_PER_TASK = 50_000


def repartition_if_small(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Repartition a small input if its scan would underutilise the available cores.

    Transcripts compress so well that a file too small to split can take seconds to process.
    Larger inputs are returned unchanged.
    """
    spark = df.sparkSession
    all_sizes = (size for path in paths for size in Folder(spark, path).file_sizes())
    sizes = list(islice(all_sizes, TARGET_TASK_COUNT))
    scan_tasks = sum(ceil(size / MIN_SPLIT_BYTES) for size in sizes)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, sum(sizes) // TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if scan_tasks < min(TARGET_TASK_COUNT, num_partitions * 0.75)
        else df
    )


def repartition_evenly(df: DataFrame, unique_key: str) -> DataFrame:
    """Hash-partition rows into even partitions of bounded size, balanced across cores.

    Use this when processing costs far more than a shuffle. A scan can't split a row group, so the
    largest files would otherwise cause straggler tasks while most cores sit idle.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        cores * ceil(row_count / (cores * MAX_ROWS_PER_TASK)),
        row_count // MIN_ROWS_PER_TASK,
    )
    return df.repartition(max(num_partitions, 1), unique_key)
