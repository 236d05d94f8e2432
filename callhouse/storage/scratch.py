"""Store intermediate results in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callhouse.storage.folders import Folder


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(Folder(spark, configured_dir).uri):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="callhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the URI of a new shared scratch directory that is deleted on application exit."""
    scratch_dir = Folder(spark, checkpoint_root(spark)).fresh(f"{prefix}-")
    scratch_dir.remove_on_exit()
    return scratch_dir.uri


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its current partitioning."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage the DataFrame as temporary Parquet files and delete them on context exit.

    Intended for wide DataFrames reused across several steps.
    """
    spark = rows.sparkSession
    staging_dir = Folder(spark, checkpoint_root(spark)).fresh("stage-")
    try:
        yield materialize_parquet(rows, f"{staging_dir.uri}/rows", partition_by)
    finally:
        staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on context exit.

    Intended for narrow DataFrames reused across several steps. Lost cache blocks are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
