"""Resolve misspelled agent names that split one agent's metrics across several rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callhouse.functions.cleaning import UNKNOWN_AGENT
from callhouse.operators.components import connected_components
from callhouse.operators.keys import skew_join
from callhouse.operators.marts import AGENT_MART_SPEC, rollup_aggregates
from callhouse.storage.scratch import checkpointed


def alias_groups(calls: DataFrame) -> DataFrame:
    """Cluster names connected by single-character edits under their most frequent spelling."""
    names = checkpointed(
        calls.filter(~F.col("agent_name").isin("", UNKNOWN_AGENT))
        .groupBy("agent_name")
        .agg(F.count("*").alias("calls"))
    )
    name_count = names.count()
    components = connected_components(
        build_typo_edges(names), name_count
    ).withColumnRenamed("node", "agent_name")
    names_with_root = names.join(components, "agent_name", "left").withColumn(
        "root", F.coalesce("root", "agent_name")
    )
    groups = names_with_root.groupBy("root").agg(
        F.min_by("agent_name", F.struct(-F.col("calls"), "agent_name")).alias(
            "canonical_name"
        ),
        F.sum("calls").alias("group_calls"),
        F.count("*").alias("group_names"),
    )
    return skew_join(names_with_root, groups, "root", name_count).select(
        "agent_name", "canonical_name", "calls", "group_calls", "group_names"
    )


def build_canonical_agent_mart(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Build the agent mart, rolling up all spellings to their `alias_groups` canonical name."""
    canonical_name = F.coalesce("canonical_name", "agent_name").alias("agent_name")
    merged = (
        AGENT_MART_SPEC.tally(fact)
        .join(groups.select("agent_name", "canonical_name"), "agent_name", "left")
        .groupBy(canonical_name)
        .agg(
            *rollup_aggregates(*AGENT_MART_SPEC.tally_names),
            F.count("*").alias("spellings")
        )
    )
    return AGENT_MART_SPEC.with_measures(merged).select(
        *AGENT_MART_SPEC.columns, "spellings"
    )


def build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect exactly those distinct names linked by single-character edits.

    Two names are within edit distance 1 if they share a prefix and suffix around a gap of at most
    one character. All names with the same (prefix, suffix) blocking key are therefore adjacent,
    so linking each to the block's minimum name connects them without enumerating every pair.
    Block size is bounded by the alphabet size.
    """
    name = F.col("agent_name")
    start = F.col("start")
    width = F.col("width")
    blocking_keys = (
        names.select(
            name, F.explode(F.sequence(F.lit(0), F.length(name))).alias("start")
        )
        .withColumn("width", F.explode(F.lit([0, 1])))
        .filter(start + width <= F.length(name))
        .select(
            name,
            F.left(name, start).alias("before"),
            F.substr(name, start + width + 1).alias("after"),
        )
    )
    return blocking_keys.select(
        name, F.min(name).over(Window.partitionBy("before", "after")).alias("least")
    )
