"""Classical multiplicative decomposition of monthly series into trend and seasonal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from quayside.forecasting.likelihood import SEASON
from quayside.forecasting.series import SERIES_KEY, explode_series
from quayside.functions.months import month_index

MIN_RATIOS = 2


def seasonal_adjustment(trimmed_df: DataFrame) -> DataFrame:
    """Return the `trend`, `seasonal_factor` and seasonally `adjusted` value for each point of each partner series.

    The trend is a centred twelve-month moving average, and is null unless all thirteen months in its window are
    present. A calendar month's factor is its mean ratio of value to positive trend, normalized so that the twelve
    factors average one. A series has factors only if each month has at least `MIN_RATIOS` ratios and a positive
    mean. Windows are partitioned by series, so their size is bounded by the number of months.
    """
    index = col("index")
    actual = col("actual")
    trend = col("trend")
    raw_factor = col("raw_factor")
    series_window = Window.partitionBy(*SERIES_KEY)
    half_season = SEASON // 2
    outer_window, inner_window = (
        series_window.orderBy(index).rangeBetween(-radius, radius)
        for radius in (half_season, half_season - 1)
    )
    actual_decimal = actual.cast("decimal(20,0)")
    moving_average = (
        F.sum(actual_decimal).over(outer_window)
        + F.sum(actual_decimal).over(inner_window)
    ).cast("double") / (2 * SEASON)

    month_window = Window.partitionBy(*SERIES_KEY, index % SEASON)
    ratio = when(trend > 0, actual / trend)
    mean_ratio = when(
        count(ratio).over(month_window) >= MIN_RATIOS, avg(ratio).over(month_window)
    )
    deduped_factor = when(col("is_first") & (raw_factor > 0), raw_factor)
    mean_factor = when(
        count(deduped_factor).over(series_window) == SEASON,
        avg(deduped_factor).over(series_window),
    )
    return (
        explode_series(trimmed_df)
        .withColumn("index", month_index("month"))
        .withColumn(
            "trend", when(count("*").over(outer_window) > SEASON, moving_average)
        )
        .withColumns(
            {
                "raw_factor": mean_ratio,
                "is_first": index == F.min(index).over(month_window),
            }
        )
        .select(
            *SERIES_KEY,
            "month",
            actual,
            trend,
            (raw_factor / mean_factor).alias("seasonal_factor"),
        )
        .withColumn("adjusted", actual / col("seasonal_factor"))
    )
