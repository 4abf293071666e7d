"""Rolling-origin backtests: refit at each historical month, compare forecasts with actuals, and rank the models.

A candidate is a (training start, AR order) pair. A sample is a candidate's forecast for one origin and horizon.
All inputs derive from the output of `build_training_windows` for partner series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_position,
    avg,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.forecasting import model
from quayside.forecasting.series import SERIES_KEY, horizons, point, seasonal_naive
from quayside.settings import ForecastSettings

WINDOW_KEY = (*SERIES_KEY, "train_start")
CANDIDATE_KEY = (*WINDOW_KEY, "ar_order")


def with_ar_orders(windows: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Explode each training window into one row per AR order and repartition for fitting."""
    return model.repartition_for_fitting(
        windows.withColumn("ar_order", explode(lit(list(settings.ar_orders))))
    )


def folds(windows: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return one row per expanding-window fold and horizon, with its target and baseline prediction."""
    origins = windows.withColumns(
        {
            "positive_points": _count_leading_positive_points(),
            "train_points": explode(_fold_origins(col("points") - 1)),
        }
    )
    return _with_targets(origins, settings).select(
        *WINDOW_KEY,
        "origin_month",
        "horizon",
        "train_points",
        "target_month",
        "actual",
        "naive",
        (col("train_points") <= col("positive_points")).alias("is_fittable"),
    )


def baseline_metrics(windows: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Compute seasonal-naive MAE and MAPE per horizon, on the same samples used to score the models."""
    valid_samples = folds(windows, settings).filter(
        col("is_fittable") & (col("actual") > 0)
    )
    return valid_samples.groupBy(*WINDOW_KEY, "horizon").agg(
        count("*").cast("int").alias("samples"),
        avg(_absolute_error("naive")).alias("baseline_mae"),
        avg(_percentage_error("naive")).alias("baseline_mape"),
    )


def samples(windows: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return each candidate's forecast and prediction intervals for every fittable fold and positive target.

    All folds of a candidate are fitted from one row, so its series is shuffled once, not per fold.
    """
    fittable = windows.withColumn(
        "last_fold", least(_count_leading_positive_points(), col("points") - 1)
    )
    candidates = with_ar_orders(
        fittable.filter(col("last_fold") >= col("first_fold")), settings
    )
    fits = model.fit(col("ar_order"), _fold_origins(col("last_fold")), settings.horizon)
    origins = candidates.withColumn("fit", explode(fits)).withColumn(
        "train_points", col("fit.train_points")
    )
    targets = _with_targets(origins, settings).filter(col("actual") > 0)
    predictions = (
        value.alias(name)
        for name, value in model.bands(col("fit"), col("horizon")).items()
    )
    return targets.select(
        *CANDIDATE_KEY,
        "origin_month",
        "horizon",
        "target_month",
        "actual",
        "naive",
        *predictions,
    )


def compute_sample_errors(backtest_samples: DataFrame) -> DataFrame:
    """Compute the model and baseline errors for each sample."""
    return backtest_samples.select(
        *CANDIDATE_KEY,
        "origin_month",
        "horizon",
        "target_month",
        "actual",
        col("forecast").alias("predicted"),
        _absolute_error("forecast").alias("abs_error"),
        _percentage_error("forecast").alias("ape"),
        _percentage_error("naive").alias("baseline_ape"),
    )


def metrics(sample_errors: DataFrame) -> DataFrame:
    """Compute mean errors per candidate and horizon. `origins` lists the origin months of the included folds."""
    return sample_errors.groupBy(*CANDIDATE_KEY, "horizon").agg(
        count("*").cast("int").alias("samples"),
        avg("ape").alias("mape"),
        avg("abs_error").alias("mae"),
        avg("baseline_ape").alias("baseline_mape"),
        collect_list("origin_month").alias("origins"),
    )


def score_candidates(horizon_metrics: DataFrame) -> DataFrame:
    """Score candidates by unweighted mean MAPE across horizons and flag the best per series with `is_chosen`.

    Horizons are summed in order, so equivalent candidates tie exactly. Ties are broken by earliest training
    start, then lowest AR order. Candidates with a non-finite prediction are excluded.
    """

    def average_metric(metric: str) -> Column:
        values = col("by_horizon")[metric]
        return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)

    candidates = (
        horizon_metrics.repartition(*SERIES_KEY)
        .groupBy(*CANDIDATE_KEY)
        .agg(
            size(array_distinct(flatten(collect_list("origins")))).alias("folds"),
            sort_array(
                collect_list(struct("horizon", "mape", "mae", "baseline_mape"))
            ).alias("by_horizon"),
        )
        .withColumns(
            {
                "score": average_metric("mape"),
                "baseline_score": average_metric("baseline_mape"),
            }
        )
        .filter(model.is_finite(col("score")))
    )
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "score", "train_start", "ar_order"
    )
    return candidates.withColumn("is_chosen", row_number().over(rank_window) == 1)


def coverage(backtest_samples: DataFrame) -> DataFrame:
    """Compute the fraction of actuals within each prediction interval, pooled over all partners."""
    coverage_cols = (
        avg(
            col("actual")
            .between(col(f"lower{level}"), col(f"upper{level}"))
            .cast("int")
        ).alias(f"coverage{level}")
        for level in model.INTERVAL_Z_SCORES
    )
    grouped = backtest_samples.groupBy("series", "train_start", "ar_order", "horizon")
    return grouped.agg(count("*").alias("samples"), *coverage_cols)


def find_anomalous_months(backtest_samples: DataFrame) -> DataFrame:
    """Return months whose actual is above or below all models' one-step-ahead 95% prediction intervals."""
    one_step_samples = backtest_samples.filter(col("horizon") == 1)
    monthly_bounds = one_step_samples.groupBy(
        *SERIES_KEY, col("target_month").alias("month"), "actual"
    ).agg(
        F.min("lower95").alias("lower95"),
        F.max("upper95").alias("upper95"),
        count("*").cast("int").alias("models"),
    )
    direction = when(col("actual") < col("lower95"), "below").when(
        col("actual") > col("upper95"), "above"
    )
    return monthly_bounds.withColumn("direction", direction).filter(
        col("direction").isNotNull()
    )


def _fold_origins(last_fold: Column) -> Column:
    return sequence("first_fold", last_fold)


def _count_leading_positive_points() -> Column:
    """Count the leading positive observations, which is the length of the longest fittable fold."""
    is_non_positive = transform("actuals", lambda actual: actual <= 0)
    return (array_position(array_append(is_non_positive, True), True) - 1).cast("int")


def _with_targets(origins: DataFrame, settings: ForecastSettings) -> DataFrame:
    target_pos = col("train_points") + col("horizon")
    steps = origins.withColumn("horizon", explode(horizons(settings))).filter(
        target_pos <= col("points")
    )
    return steps.withColumns(
        {
            "origin_month": point("months", col("train_points")),
            "target_month": point("months", target_pos),
            "actual": point("actuals", target_pos),
            "naive": seasonal_naive(target_pos),
        }
    )


def _absolute_error(prediction_col: str) -> Column:
    return F.abs(col(prediction_col).cast("double") - col("actual"))


def _percentage_error(prediction_col: str) -> Column:
    return 100.0 * _absolute_error(prediction_col) / col("actual")
