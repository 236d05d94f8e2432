"""Daily call volume forecasting for staffing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callhouse.operators.frames import union_by_name
from callhouse.operators.marts import metric_date, additive_aggregates


def forecast_volume(
    fact_df: DataFrame, start_date: date, days: int = 28, half_life_weeks: float = 52
) -> DataFrame:
    """Return forecast and actual call volume for `days` days beginning on `start_date`.

    Each forecast is the weighted median for that weekday over the full history since the first
    call; days without calls count as 0. This preserves weekly seasonality and is robust to outliers
    such as campaigns or outages. Weights halve every `half_life_weeks` but never reach zero.
    """
    day = F.col("metric_date")
    actual_calls = F.col("actual_calls")
    end_date = start_date + timedelta(days - 1)
    daily_counts_df = (
        fact_df.groupBy(metric_date())
        .agg(*additive_aggregates("total_calls"))
        .filter(day <= end_date)
    )
    date_spine_df = daily_counts_df.agg(
        F.least(F.min(day), F.lit(start_date)).alias("start")
    ).select(F.explode(F.sequence("start", F.lit(end_date))).alias("metric_date"))
    volumes_df = (
        union_by_name(daily_counts_df, date_spine_df)
        .groupBy(day)
        .agg(F.coalesce(F.sum("total_calls"), F.lit(0)).alias("actual_calls"))
    )
    age_in_half_lives = F.greatest(F.datediff(F.lit(start_date), day), F.lit(0)) / (
        7 * half_life_weeks
    )
    weight = F.greatest(F.round(1000 * F.pow(0.5, age_in_half_lives)), F.lit(1)).cast(
        "long"
    )
    weighted_median = F.percentile(F.when(day < start_date, actual_calls), 0.5, weight)
    forecast = F.coalesce(
        weighted_median.over(Window.partitionBy(F.weekday(day))), F.lit(0.0)
    )
    return volumes_df.select(
        day, actual_calls, forecast.alias("forecast_calls")
    ).filter(day >= start_date)
