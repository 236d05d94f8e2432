"""Key-based joins, deduplication and upserts for tables without indexes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from callhouse.storage.scratch import checkpointed

# Maximum number of keys to broadcast. Call ids, names and file keys are short, so this amounts to
# a few tens of megabytes.
BROADCAST_KEYS = 250_000

# Number of most frequent keys treated as hot. Any other key has at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000


def is_broadcastable(row_count: int | None) -> bool:
    """Return whether the row count is known and within the broadcast threshold."""
    return row_count is not None and row_count <= BROADCAST_KEYS


def broadcast_if_small(keys_df: DataFrame, row_count: int | None) -> DataFrame:
    """Add a broadcast hint if the row count is known and small; otherwise allow a shuffle join."""
    return F.broadcast(keys_df) if is_broadcastable(row_count) else keys_df


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    key_count: int | None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join skewed rows to a lookup table with one row for each of `key_count` keys.

    If the lookup is too large to broadcast, only the hot keys are broadcast and the rest shuffled.
    Spark's own skew join optimization doesn't apply next to an aggregation on the same key.
    """
    if is_broadcastable(key_count):
        return rows.join(F.broadcast(lookup), key, how)
    top_key_counts = rows.groupBy(key).count().orderBy(F.desc("count")).limit(HOT_KEYS)
    hot_keys = F.broadcast(checkpointed(top_key_counts.select(key)))
    hot_lookup = F.broadcast(lookup.join(hot_keys, key, "left_semi"))
    hot_joined = rows.join(hot_keys, key, "left_semi").join(hot_lookup, key, how)
    return hot_joined.union(
        rows.join(hot_keys, key, "left_anti").join(lookup, key, how)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by the `order` columns.

    Partial aggregation keeps one row per key in each task before the shuffle, so heavily
    duplicated keys don't cause skew.
    """
    values = F.struct(*(name for name in rows.columns if name not in keys))
    first_rows = rows.groupBy(*keys).agg(
        F.min_by(values, F.struct(*order)).alias("first")
    )
    return first_rows.select(*keys, "first.*")


def semi_join_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int | None
) -> DataFrame:
    """Return the stored rows whose key appears in a batch of at most `batch_size` rows."""
    batch_keys = broadcast_if_small(batch.select(*keys), batch_size)
    return stored.join(batch_keys, list(keys), "left_semi")


def anti_join_stored(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Return the batch rows whose key is not in `stored`."""
    return batch.join(
        _prune_stored_keys(batch, stored, keys, batch_size), list(keys), "left_anti"
    )


def _prune_stored_keys(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], batch_size: int | None
) -> DataFrame:
    """Return the stored keys to use as the right side of an anti or outer join with the batch.

    These joins can't broadcast their left side, so even a tiny batch would shuffle every stored
    key. For a small batch, the stored keys are instead scanned and filtered to those in the batch.
    """
    stored_keys = stored.select(*keys)
    if is_broadcastable(batch_size):
        stored_keys = F.broadcast(
            semi_join_batch(stored_keys, batch, keys, batch_size).distinct()
        )
    return stored_keys


def deduplicate_new_rows(
    batch: DataFrame,
    stored: DataFrame,
    key: str,
    order: Sequence[str],
    batch_size: int | None,
    batch_keys: DataFrame | None = None,
) -> DataFrame | None:
    """Return the first batch row by `order` for each key not in `stored`, or None if none is new.

    Rows are selected using only the key and order columns, so a batch with no new keys shuffles no
    wide rows. Conflicting keys (already stored or duplicated) are removed with an anti join if
    there are none, or if they are the smaller of the two possible broadcasts. Otherwise the
    selected rows are fetched with an inner join. Only rows of duplicated keys are aggregated again.

    If the batch's key and order columns are already available, pass them as `batch_keys`. The
    batch is then read only to fetch the selected rows.
    """
    batch_keys = batch if batch_keys is None else batch_keys
    sort_key = F.struct(*order)
    key_stats = batch_keys.groupBy(key).agg(
        F.min(sort_key).alias("_place"), F.count("*").alias("_rows")
    )
    stored_keys = _prune_stored_keys(batch_keys, stored, [key], batch_size).withColumn(
        "_stored", F.lit(True)
    )
    is_new = F.col("_stored").isNull()
    has_conflict = ~is_new | (F.col("_rows") > 1)
    observation = Observation()
    counts = F.count_if(is_new).alias("new"), F.count_if(has_conflict).alias(
        "contested"
    )
    key_stats = checkpointed(
        key_stats.join(stored_keys, key, "left").observe(observation, *counts)
    )
    new_count = observation.get["new"]
    conflict_count = observation.get["contested"]
    if not new_count:
        return None
    # Pack the order columns into `_place`. The unique and duplicate branches then need the same
    # batch columns, and share one scan and shuffle if a shuffle is required.
    packed_cols = {name: F.col("_place")[name] for name in order if name != key}
    packed_batch = (
        batch.filter(F.col(key).isNotNull())
        .withColumn("_place", sort_key)
        .drop(*packed_cols)
    )

    def fetch_first_rows(candidates: DataFrame) -> DataFrame:
        new_keys = candidates.filter(is_new).select(key, "_place")
        # An empty broadcast lets Spark eliminate the join before scanning the batch for it.
        return packed_batch.join(
            broadcast_if_small(new_keys, new_count if conflict_count else 0),
            [key, "_place"],
        )

    if not conflict_count or (
        conflict_count < new_count and is_broadcastable(new_count)
    ):
        unique_rows = anti_join_stored(
            packed_batch, F.broadcast(key_stats.filter(has_conflict)), [key]
        )
    else:
        unique_rows = fetch_first_rows(key_stats.filter(~has_conflict))
    duplicate_rows = fetch_first_rows(key_stats.filter(has_conflict))
    deduplicated = unique_rows.unionByName(
        first_per_key(duplicate_rows, [key], ["_place"])
    )
    return deduplicated.withColumns(packed_cols).select(*batch.columns)


def upsert_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `stored` with `changes` upserted: new keys are inserted and existing ones replaced."""
    unioned = changes.select(*stored.columns, F.lit(0).alias("age")).unionByName(
        stored.withColumn("age", F.lit(1))
    )
    return first_per_key(unioned, keys, ["age"]).drop("age")
