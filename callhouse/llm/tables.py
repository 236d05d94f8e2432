"""Read corpus tables and materialize intermediate results that survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from callhouse.storage.scans import repartition_if_small
from callhouse.storage.scratch import scratch_folder, materialize_parquet


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. `spread` repartitions small inputs to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    return repartition_if_small(df, [path]) if spread else df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize `df` in shared scratch storage for the lifetime of the application."""
    return materialize_parquet(df, f"{scratch_folder(df.sparkSession, label)}/rows")
