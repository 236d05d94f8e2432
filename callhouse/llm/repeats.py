"""Collapse and restore exact duplicate rows (id included), whose skew hashing cannot fix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.llm.tables import stored
from callhouse.operators.keys import skew_join

# Maximum number of copies of a row generated per batch.
COPIES_AT_ONCE = 10_000


def deduplicate_with_counts(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows with their counts in `copies`. Null is treated as a regular key.

    Candidate duplicates are detected on `key` alone. Only rows with a duplicated key are grouped
    by all columns, with partial aggregation before the shuffle.
    """
    keyed = rows.withColumn("_key", F.xxhash64(key))
    duplicate_keys = stored(
        keyed.groupBy("_key").agg(F.count("*").alias("_n")).filter("_n > 1"), "keys"
    )
    single_copy = F.lit(1).cast("long").alias("copies")
    if not (n_duplicate_keys := duplicate_keys.count()):
        return rows.select("*", single_copy)
    joined = skew_join(keyed, duplicate_keys, "_key", n_duplicate_keys, "left")
    deduplicated = (
        joined.filter("_n > 1").groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    )
    return (
        joined.filter(F.col("_n").isNull())
        .select(*rows.columns, single_copy)
        .union(deduplicated)
    )


def restore_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Repeat each row `copies` times, distributing large counts across tasks in batches."""
    copies = F.col("copies")
    batch_size = F.lit(COPIES_AT_ONCE)
    batches = rows.withColumn(
        "copies", F.explode(F.sequence(copies, F.lit(1), -batch_size))
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.least(copies, batch_size)))
    return (
        batches.hint("rebalance", key, "copies")
        .withColumn("copies", copy_index)
        .drop("copies")
    )
