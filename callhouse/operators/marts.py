"""Measures for the agent and daily marts, reused by most reports.

Every measure is derived from additive counts and sums. This allows partial aggregation before any
shuffle, and incremental updates of stored aggregates without rereading earlier calls.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.arithmetic import percent, safe_divide
from callhouse.functions.clock import to_calendar_date

_ADDITIVE_MEASURES = {
    "total_calls": "count(*)",
    "total_conversions": "count_if(is_conversion)",
    "total_upsell_amount": "sum(upsell_amount)",
    "positive_calls": "count_if(sentiment_score = 'positive')",
    "negative_calls": "count_if(sentiment_score = 'negative')",
    "neutral_calls": "count_if(sentiment_score = 'neutral')",
    "confidence_sum": "sum(sentiment_confidence)",
    "confidence_calls": "count(sentiment_confidence)",
}

ADDITIVE_SALES_MEASURES = ("total_calls", "total_conversions", "total_upsell_amount")
SALES_MEASURES = (
    "total_calls",
    "total_conversions",
    "conversion_rate",
    "total_upsell_amount",
)


def additive_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named additive measures from fact rows."""
    return [F.expr(f"{_ADDITIVE_MEASURES[name]} AS {name}") for name in names]


def rollup_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions that roll up additive measures from a finer grain."""
    return [F.sum(name).alias(name) for name in names]


def with_sales_measures(aggregated: DataFrame) -> DataFrame:
    """Derive the `SALES_MEASURES` from the `ADDITIVE_SALES_MEASURES`."""
    return aggregated.withColumns(
        {
            "conversion_rate": percent_of_calls("total_conversions"),
            "total_upsell_amount": F.col("total_upsell_amount").cast(schemas.TOTAL),
        }
    )


def aggregate_sales(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the `SALES_MEASURES` for fact rows grouped by `keys`."""
    return with_sales_measures(
        fact.groupBy(*keys).agg(*additive_aggregates(*ADDITIVE_SALES_MEASURES))
    )


def percent_of_calls(count_col: str) -> Column:
    """Return `count_col` as a percentage of `total_calls`."""
    return percent(F.col(count_col), F.col("total_calls"))


def metric_date() -> Column:
    """Return the reporting date of a call."""
    return to_calendar_date(F.col("call_timestamp")).alias("metric_date")


@dataclass(frozen=True)
class MartSpec:
    """Specification for building a mart from the fact table."""

    # The key, followed by the measures.
    columns: Sequence[str]
    key_of_call: Callable[[], Column]
    tally_names: Sequence[str]
    further_measures: Callable[[], dict[str, Column]]
    # Audit timestamp column that records when a row was last written.
    stamp: str

    @property
    def key(self) -> str:
        """Name of the primary key column."""
        return self.columns[0]

    def tally(self, fact: DataFrame) -> DataFrame:
        """Aggregate the additive measures by key."""
        return fact.groupBy(self.key_of_call()).agg(
            *additive_aggregates(*self.tally_names)
        )

    def with_measures(self, aggregated: DataFrame) -> DataFrame:
        """Add the measures derived from the additive ones."""
        return with_sales_measures(aggregated).withColumns(self.further_measures())

    def of(self, fact: DataFrame) -> DataFrame:
        """Build the mart's key and measures from the given fact rows."""
        return self.with_measures(self.tally(fact)).select(*self.columns)


def _agent_measures() -> dict[str, Column]:
    upsell_per_call = safe_divide(F.col("total_upsell_amount"), F.col("total_calls"))
    return {
        "avg_upsell_per_call": F.round(upsell_per_call, 2).cast(schemas.AMOUNT),
        "positive_sentiment_pct": percent_of_calls("positive_calls"),
        "negative_sentiment_pct": percent_of_calls("negative_calls"),
    }


def _daily_measures() -> dict[str, Column]:
    mean_confidence = safe_divide(F.col("confidence_sum"), F.col("confidence_calls"))
    return {"avg_sentiment_score": F.round(mean_confidence, 2).cast(schemas.CONFIDENCE)}


AGENT_MART_SPEC = MartSpec(
    columns=schemas.AGENT_MEASURES.names,
    key_of_call=lambda: F.col("agent_name"),
    tally_names=(*ADDITIVE_SALES_MEASURES, "positive_calls", "negative_calls"),
    further_measures=_agent_measures,
    stamp="last_updated",
)
DAILY_MART_SPEC = MartSpec(
    columns=schemas.DAILY_MEASURES.names,
    key_of_call=metric_date,
    tally_names=tuple(_ADDITIVE_MEASURES),
    further_measures=_daily_measures,
    stamp="created_at",
)
