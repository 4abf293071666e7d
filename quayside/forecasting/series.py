"""Monthly time series, one per row: key columns plus the arrays `months` and `actuals`, sorted by month.

Facts are aggregated by month before they are collected, so array size is bounded by the number of months
regardless of trade volume. Missing months are not filled, so lags count points, not calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from quayside.forecasting.likelihood import SEASON
from quayside.functions.money import sum_dollars
from quayside.functions.months import month_index, shift_month
from quayside.operators.common import pivot_flows, filter_facts, filter_trade_flows
from quayside.settings import ForecastSettings, TrainingStart

SERIES_NAMES = ("imports", "exports", "total")
SERIES_KEY = ("country_code", "series")
CHAPTER_SERIES_KEY = ("country_code", "trade_type", "hs2")

# Minimum series length required to check for a partial last month.
MIN_POINTS_TO_TRIM = 6


def build_partner_series(facts_df: DataFrame, partner: str | None = None) -> DataFrame:
    """Build the import, export and total series for every partner code, or only for `partner`.

    If `partner` is given but has no facts, it still gets three series, all empty.
    """
    filtered_df = filter_facts(facts_df, partner=partner).filter(
        col("country_code").isNotNull()
    )
    monthly_df = pivot_flows(filtered_df, "country_code", "date")
    points = sort_array(collect_list(struct("date", *SERIES_NAMES))).alias("points")
    if partner is None:
        partners_df = monthly_df.groupBy("country_code").agg(points)
    else:
        partners_df = monthly_df.agg(lit(partner).alias("country_code"), points)
    series_structs = (
        struct(lit(name).alias("series"), col("points")[name].alias("actuals"))
        for name in SERIES_NAMES
    )
    return partners_df.select(
        "country_code",
        col("points.date").alias("months"),
        inline(array(*series_structs)),
    )


def build_chapter_series(facts_df: DataFrame) -> DataFrame:
    """Build one series per partner code, trade flow and HS chapter."""
    filtered_df = filter_trade_flows(facts_df).filter(
        col("country_code").isNotNull() & col("hs2").isNotNull()
    )
    return (
        filtered_df.groupBy(*CHAPTER_SERIES_KEY, "date")
        .agg(sum_dollars().alias("actual"))
        .groupBy(*CHAPTER_SERIES_KEY)
        .agg(sort_array(collect_list(struct("date", "actual"))).alias("points"))
        .select(
            *CHAPTER_SERIES_KEY,
            col("points.date").alias("months"),
            col("points.actual").alias("actuals"),
        )
    )


def point(array_col: str, position: Column | int) -> Column:
    """Return the array element at a 1-based position, or null if it is out of bounds."""
    return get(array_col, position - 1)


def explode_series(series_df: DataFrame) -> DataFrame:
    """Explode partner series into long format, with one row per month and its 1-based `position`."""
    exploded_df = series_df.select(
        *SERIES_KEY,
        _has_gaps(),
        posexplode(arrays_zip("months", "actuals")).alias("index", "point"),
    )
    return exploded_df.select(
        *SERIES_KEY,
        col("point.months").alias("month"),
        col("point.actuals").alias("actual"),
        (col("index") + 1).alias("position"),
        "has_gaps",
    )


def trim_partial_month(series_df: DataFrame) -> DataFrame:
    """Drop the last point if it is below half the median of the previous three and that median is positive.

    The latest month is often published before it is complete. Adds the columns used in the check, plus
    `is_trimmed` and `trained_through`, the last month retained.
    """
    n_points = col("points")
    last_actual = col("last_actual")
    median = col("recent_median")
    stats_df = series_df.withColumn("points", size("months")).withColumns(
        {
            "last_month": point("months", n_points),
            "last_actual": point("actuals", n_points),
            "recent_median": when(
                n_points >= MIN_POINTS_TO_TRIM, sort_array(F.slice("actuals", -4, 3))[1]
            ),
        }
    )
    is_partial = (median > 0) & (last_actual < median - shiftright(median, 1))
    n_retained = n_points - col("is_trimmed").cast("int")
    return stats_df.withColumn(
        "is_trimmed", coalesce(is_partial, lit(False))
    ).withColumns(
        {
            "trained_through": point("months", n_retained),
            "months": F.slice("months", 1, n_retained),
            "actuals": F.slice("actuals", 1, n_retained),
        }
    )


def recent_history(n_points: int) -> Column:
    """Return the last `n_points` points of a series as an array of (month, actual) structs."""
    pairs = zip_with(
        "months", "actuals", lambda m, a: struct(m.alias("month"), a.alias("actual"))
    )
    return F.slice(pairs, greatest(size("months") - n_points + 1, lit(1)), n_points)


def seasonal_naive(position: Column) -> Column:
    """Return the seasonal naive prediction for a position: the value one season earlier, or null if there is none."""
    return point("actuals", position - SEASON)


def naive_forecast(trimmed_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return the seasonal naive baseline forecast for each partner series, floored at 0."""
    horizon = col("horizon")
    naive = seasonal_naive(size("actuals") + horizon)
    return trimmed_df.withColumn("horizon", explode(horizons(settings))).select(
        *SERIES_KEY,
        "horizon",
        shift_month("trained_through", horizon).alias("month"),
        when(naive < 0, 0).otherwise(naive).alias("naive"),
    )


def horizons(settings: ForecastSettings) -> Column:
    """Return an array of the integers from 1 through the forecast horizon."""
    return sequence(lit(1), lit(settings.horizon))


def count_points_since(start_month: Column | str) -> Column:
    """Count the points of a series in or after `start_month`."""
    return size(F.filter("months", lambda month: month >= start_month))


def since(series_df: DataFrame, start_month: Column) -> DataFrame:
    """Slice each series from `start_month` onward and set `points` to its new length."""
    n_points = col("points")
    sliced_cols = {
        name: F.slice(name, size(name) - n_points + 1, n_points)
        for name in ("months", "actuals")
    }
    return series_df.withColumn("points", count_points_since(start_month)).withColumns(
        sliced_cols
    )


def build_training_windows(
    trimmed_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Return one row per series and `train_start`, sliced from that start. Drops windows that are too short."""
    start_structs = (
        struct(
            lit(start.month).alias("train_start"),
            lit(start.first_fold).alias("first_fold"),
        )
        for start in settings.starts
    )
    windows_df = since(
        trimmed_df.select("*", inline(array(*start_structs))), col("train_start")
    )
    return windows_df.filter(col("points") >= col("first_fold") + settings.min_folds)


def is_all_positive() -> Column:
    """Check that all actuals are positive, as the model's log transform requires."""
    return array_min("actuals") > 0


def check_eligibility(trimmed_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return the forecast eligibility of each partner series: `ok`, `too_short` or `non_positive`."""

    def get_count_col_name(start: TrainingStart) -> str:
        return f"points_{start.month.removesuffix('-01').replace('-', '_')}"

    any_long_enough = lit(False)
    is_eligible = lit(False)
    for start in settings.starts:
        n_points = col(get_count_col_name(start))
        is_long_enough = n_points >= start.first_fold + settings.min_folds
        any_long_enough |= is_long_enough
        is_eligible |= is_long_enough & (
            array_min(F.slice("actuals", size("actuals") - n_points + 1, n_points)) > 0
        )
    count_cols = {
        get_count_col_name(start): count_points_since(start.month)
        for start in settings.starts
    }
    status = (
        when(is_eligible, "ok")
        .when(any_long_enough, "non_positive")
        .otherwise("too_short")
    )
    return trimmed_df.withColumns(count_cols).select(
        *SERIES_KEY, *count_cols, status.alias("status"), "trained_through", _has_gaps()
    )


def _has_gaps() -> Column:
    month_span = month_index(array_max("months")) - month_index(array_min("months")) + 1
    return (month_span > size("months")).alias("has_gaps")
