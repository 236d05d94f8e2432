"""Find unscored calls and merge new scores into the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.operators.keys import (
    broadcast_if_small,
    semi_join_batch,
    anti_join_stored,
)
from callhouse.operators.ordering import rank_top_n
from callhouse.storage.scratch import checkpointed


def get_unscored_calls_by_id(calls: DataFrame, scored: DataFrame) -> DataFrame:
    """Return calls whose id is not in `scored`; optimized for when most are already scored.

    The unscored ids are computed and counted first. Transcripts are shuffled only if there are too
    many ids to broadcast.
    """
    unscored_ids = checkpointed(
        anti_join_stored(calls.select("call_id"), scored, ["call_id"])
    )
    return semi_join_batch(calls, unscored_ids, ["call_id"], unscored_ids.count())


def get_latest_unscored_calls(
    calls: DataFrame, scored: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the latest `limit` calls whose id is not in `scored`, with their rank in `place`.

    Only ids and timestamps are joined and ranked; transcripts are fetched for the top rows only.
    """
    unscored = anti_join_stored(
        calls.select("call_id", "call_timestamp"), scored, ["call_id"]
    )
    latest = rank_top_n(unscored, [F.desc("call_timestamp"), F.asc("call_id")], limit)
    return calls.join(
        broadcast_if_small(latest.select("call_id", "place"), limit), "call_id"
    )


def merge_scores(fact: DataFrame, rescored: DataFrame) -> DataFrame:
    """Return the fact table with new scores upserted by `call_id`, and each row's `merge_action`.

    `merge_action` is `inserted`, `updated`, `unchanged`, or `kept` for an existing row without a
    new score. An updated row keeps its `created_at` and gets a new `updated_at`.
    """
    values = F.struct(
        *(name for name in schemas.SCORED_CALL.names if name != "call_id")
    )
    old = F.col("old")
    new = F.col("new")
    action = F.col("merge_action")
    joined = fact.select(
        "call_id", values.alias("old"), "created_at", "updated_at"
    ).join(rescored.select("call_id", values.alias("new")), "call_id", "full")
    merged = joined.withColumns(
        {
            "row": F.coalesce(new, old),
            "merge_action": F.when(new.isNull(), "kept")
            .when(old.isNull(), "inserted")
            .when(new.eqNullSafe(old), "unchanged")
            .otherwise("updated"),
        }
    )

    def refresh_timestamp(timestamp_col: str, *actions: str) -> Column:
        now = F.when(action.isin(*actions), F.localtimestamp())
        return F.coalesce(now, timestamp_col).alias(timestamp_col)

    return merged.select(
        "call_id",
        "row.*",
        refresh_timestamp("created_at", "inserted"),
        refresh_timestamp("updated_at", "inserted", "updated"),
        action,
    )
