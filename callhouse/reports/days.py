"""Call centre time series. Windows run over time-based aggregates, never individual calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.clock import to_calendar_date
from callhouse.operators.marts import (
    rollup_aggregates,
    metric_date,
    percent_of_calls,
    additive_aggregates,
)
from callhouse.operators.ordering import rank_single_partition

# A day is anomalous if its volume differs from the baseline by more than this factor.
ANOMALY_FACTOR = 2


def sales_trend(daily_mart: DataFrame) -> DataFrame:
    """Return daily conversion rate and revenue, cast to double for charting."""
    series = daily_mart.select(
        "metric_date",
        F.col("conversion_rate").cast("double"),
        F.col("total_upsell_amount").cast("double"),
    )
    return rank_single_partition(series, [F.asc("metric_date")])


def sentiment_trend(daily_mart: DataFrame) -> DataFrame:
    """Return daily counts of positive, neutral and negative calls."""
    series = daily_mart.select(
        "metric_date", "positive_calls", "neutral_calls", "negative_calls"
    )
    return rank_single_partition(series, [F.asc("metric_date")])


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Aggregate volume and conversions for each of the 168 hours of the week; Monday is day 1."""
    timestamp = F.col("call_timestamp")
    hourly_totals = fact.groupBy(
        (F.weekday(timestamp) + 1).alias("day_of_week"),
        F.hour(timestamp).alias("hour_of_day"),
    ).agg(
        *additive_aggregates("total_calls", "total_conversions"),
        F.sum("call_duration_seconds").alias("total_seconds"),
    )
    hour_spine = fact.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("day_of_week"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"),
    )
    return (
        hour_spine.join(hourly_totals, hour_spine.columns, "left")
        .fillna(0)
        .select(
            *hour_spine.columns,
            "total_calls",
            "total_conversions",
            percent_of_calls("total_conversions").alias("conversion_rate"),
            "total_seconds",
        )
    )


def daily_volume(fact: DataFrame) -> DataFrame:
    """Return `total_calls` for every date from the first call to the last, filling gaps with 0."""
    date = F.col("metric_date")
    gap_end = F.date_sub(F.lead(date).over(Window.orderBy(date)), 1)
    return (
        fact.groupBy(metric_date())
        .agg(*additive_aggregates("total_calls"))
        .withColumn("until", F.coalesce(gap_end, date))
        .select(
            "total_calls",
            F.posexplode(F.sequence(date, "until")).alias("gap", "metric_date"),
        )
        .select(
            date,
            F.when(F.col("gap") == 0, F.col("total_calls"))
            .otherwise(0)
            .alias("total_calls"),
        )
    )


def volume_anomalies(fact: DataFrame) -> DataFrame:
    """Classify daily volume against the median for the same weekday in the previous four weeks."""
    calls = F.col("total_calls")
    baseline = F.col("usual_calls")
    weekday_window = Window.partitionBy(F.weekday("metric_date")).orderBy("metric_date")
    prior_counts = F.sort_array(
        F.array(*(F.lag(calls, n).over(weekday_window) for n in range(1, 5)))
    )
    median = F.when(
        prior_counts[0].isNotNull(), (prior_counts[1] + prior_counts[2]) / 2
    )
    volume_label = (
        F.when(calls > baseline * ANOMALY_FACTOR, "high")
        .when(calls < baseline / ANOMALY_FACTOR, "low")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        daily_volume(fact)
        .withColumn("usual_calls", median)
        .withColumn("verdict", volume_label)
    )


def peak_concurrency(fact: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent calls and when it was first reached.

    The running sum is computed in two stages: within each second, then across the seconds of each
    day. This bounds each window partition to the million microseconds in a second or the 86,400
    seconds in a day, regardless of call volume.
    """
    event_time = F.col("at")
    second_of_day = (F.hour(event_time) * 60 + F.minute(event_time)) * 60 + F.second(
        event_time
    )
    first_peak_time = F.min_by(event_time, F.struct(-F.col("level"), event_time))

    second_window = Window.partitionBy("metric_date", "second").orderBy(event_time)
    per_second = (
        _concurrency_deltas(fact)
        .groupBy(event_time)
        .agg(*rollup_aggregates("change"))
        .withColumns(
            {"metric_date": to_calendar_date(event_time), "second": second_of_day}
        )
        .withColumn("level", F.sum("change").over(second_window))
        .groupBy("metric_date", "second")
        .agg(
            *rollup_aggregates("change"),
            F.max("level").alias("level"),
            first_peak_time.alias("at"),
        )
    )
    day_window = Window.partitionBy("metric_date").orderBy("second")
    starting_concurrency = F.sum("change").over(day_window) - F.col("change")
    return (
        per_second.withColumn("level", F.col("level") + starting_concurrency)
        .groupBy("metric_date")
        .agg(F.max("level").alias("peak_calls"), first_peak_time.alias("peak_at"))
    )


def _concurrency_deltas(fact: DataFrame) -> DataFrame:
    """Emit +1 at each call's start and -1 at its end, plus +1 at each midnight the call spans."""
    start = F.col("call_timestamp")
    end = F.col("end")
    day = F.col("day")
    last_day = to_calendar_date(end - F.expr("INTERVAL 1 MICROSECOND"))
    deltas = (
        F.struct(event_time.alias("at"), F.lit(delta).alias("change"))
        for event_time, delta in (
            (F.greatest(start, day.cast(schemas.TIMESTAMP_NTZ)), 1),
            (end, -1),
        )
    )
    return (
        fact.filter(F.col("call_duration_seconds") > 0)
        .withColumn(
            "end", start + F.make_dt_interval(secs=F.col("call_duration_seconds"))
        )
        .withColumn("day", F.explode(F.sequence(to_calendar_date(start), last_day)))
        .select(day, F.inline(F.array(*deltas)))
        .filter(to_calendar_date(F.col("at")) == day)
    )
