"""Read raw call files from a folder or a table as `schemas.CALL_FILES` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callhouse.functions.arithmetic import safe_divide
from callhouse.operators.ordering import rank_top_n
from callhouse.sources.listing import list_files, with_payloads

# Object key prefix and suffix that identify call documents.
PREFIX = "bronze/"
SUFFIX = ".json"

# The root path of a folder of call files, or a DataFrame with one row per file.
Source = str | DataFrame

BYTES_PER_MB = 2**20


def read_call_files(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Read files whose key (path relative to `root`) starts with `prefix`, an arbitrary string."""
    return with_payloads(list_files(spark, root, prefix), root)


def read_source_files(
    spark: SparkSession, source: Source, prefix: str = PREFIX
) -> DataFrame:
    """Read call files from a root path, or return a DataFrame source unchanged."""
    return (
        source
        if isinstance(source, DataFrame)
        else read_call_files(spark, source, prefix)
    )


def filter_by_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Return files whose key starts with `prefix`, whether or not they are call documents."""
    return files.filter(F.col("object_key").startswith(prefix))


def filter_call_documents(
    files: DataFrame, batch_size: int | None = None, prefix: str = PREFIX
) -> DataFrame:
    """Filter to call documents, optionally limited to the first `batch_size` in key order.

    The limit is applied as an upper bound on the key, so only keys are sorted, never payloads.
    """
    key = F.col("object_key")
    documents = filter_by_prefix(files, prefix).filter(key.endswith(SUFFIX))
    if not batch_size:
        return documents
    last_key = (
        documents.select(key).orderBy(key).limit(batch_size).agg(F.max(key)).first()[0]
    )
    return documents.filter(key <= F.lit(last_key))


def next_batch(
    files: DataFrame, batch_size: int = 50, prefix: str = PREFIX
) -> DataFrame:
    """Return the key, rank and size of the files a load limited to `batch_size` would process."""
    keys = filter_call_documents(files, prefix=prefix).select(
        "object_key", "size_bytes"
    )
    batch = rank_top_n(keys, [F.asc("object_key")], batch_size)
    return batch.select("object_key", "place", "size_bytes")


def inventory(files: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Return the count and total size of files of any type under `prefix`. Reads no payloads."""
    megabytes = safe_divide(
        F.coalesce(F.sum("size_bytes"), F.lit(0)), F.lit(BYTES_PER_MB)
    )
    return filter_by_prefix(files, prefix).agg(
        F.count("*").alias("total_files"),
        F.bround(megabytes, 2).cast("decimal(18,2)").alias("total_size_mb"),
    )
