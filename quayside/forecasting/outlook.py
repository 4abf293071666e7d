"""Monthly forecasts with confidence labels derived from backtests.

All functions expect series preprocessed by `trim_partial_month`. A series that cannot be modelled never fails
the job: it has no forecast rows, and its outlook keeps its history and is labelled `low`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat,
    explode,
    forall,
    format_string,
    get,
    inline,
    lit,
    map_from_arrays,
    nullif,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from quayside.forecasting import backtest, model
from quayside.forecasting.series import (
    SERIES_KEY,
    horizons,
    is_all_positive,
    recent_history,
    seasonal_naive,
    since,
    build_training_windows,
)
from quayside.functions.money import clamp_dollars
from quayside.functions.months import shift_month
from quayside.settings import ForecastSettings

# The horizon whose MAPE determines whether a forecast is `reliable` or `directional`.
EVALUATION_HORIZON = 3
MODEL_DESCRIPTION_FORMAT = "SARIMAX(%d, 1, 1)x(0, 1, 1, 12) on log, train from %s"


def fit_candidate_models(
    trimmed_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Fit each candidate on its full training window and return its maximum-likelihood estimates and `converged`."""
    candidates_df = backtest.with_ar_orders(
        build_training_windows(trimmed_df, settings).filter(is_all_positive()), settings
    )
    fits = model.fit(col("ar_order"), array("points"), settings.horizon)
    fitted_df = candidates_df.select("*", inline(fits))
    return fitted_df.select(
        *backtest.CANDIDATE_KEY, "points", *model.ESTIMATES, "converged"
    )


def backtest_candidate_models(
    trimmed_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Backtest all candidate models and flag the best one for each series."""
    samples_df = backtest.samples(
        build_training_windows(trimmed_df, settings), settings
    )
    return backtest.score_candidates(
        backtest.metrics(backtest.compute_sample_errors(samples_df))
    )


def build_outlooks(trimmed_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return one row per partner series with its `history`, the `forecast` of its refitted best model, and `meta`."""
    best_models_df = backtest_candidate_models(trimmed_df, settings).filter("is_chosen")
    series_df = trimmed_df.withColumn(
        "history", recent_history(settings.history_points)
    )
    windows_df = since(
        series_df.join(best_models_df, list(SERIES_KEY), "left"), col("train_start")
    )
    refitted_df = _with_final_fit(windows_df, col("ar_order"), settings)
    return refitted_df.select(
        *SERIES_KEY,
        "train_start",
        "ar_order",
        "history",
        _forecast_points(settings).alias("forecast"),
        _build_metadata(settings).alias("meta"),
    )


def explode_forecasts(outlooks_df: DataFrame) -> DataFrame:
    """Explode the forecasts from `build_outlooks` into one row per series and horizon."""
    exploded_df = outlooks_df.select(
        *SERIES_KEY, "train_start", "ar_order", inline("forecast")
    )
    leading_cols = (*SERIES_KEY, "horizon", "month")
    return exploded_df.select(
        *leading_cols,
        *(name for name in exploded_df.columns if name not in leading_cols),
    )


def select_longest_windows(
    trimmed_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Return the training windows for the first training start, keeping only those that can be fitted."""
    return build_training_windows(
        trimmed_df, replace(settings, starts=settings.starts[:1])
    ).filter(is_all_positive())


def forecast_with_airline_model(
    trimmed_df: DataFrame, keys: tuple[str, ...], settings: ForecastSettings
) -> DataFrame:
    """Forecast any series with the airline model (AR order 0). Skips backtesting, so each series needs one fit."""
    fitted_df = _with_final_fit(
        select_longest_windows(trimmed_df, settings), lit(0), settings
    )
    return fitted_df.select(*keys, inline(_forecast_points(settings)))


def forecast_from_coefficients(
    models_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Return unrounded forecasts for training windows with `ar`, `ma`, `seasonal_ma` and `sigma2` columns."""
    horizon = col("horizon")
    fitted_df = models_df.withColumn("fit", model.apply_coefficients(settings.horizon))
    return fitted_df.withColumn("horizon", explode(horizons(settings))).select(
        *SERIES_KEY,
        "horizon",
        shift_month("trained_through", horizon).alias("month"),
        *(
            value.alias(name)
            for name, value in model.bands(col("fit"), horizon).items()
        ),
    )


def confidence(
    score: Column, baseline_score: Column, evaluation_mape: Column, reliable_mape: float
) -> Column:
    """Label a model that beats the baseline `reliable` or `directional` based on its error, and any other `low`."""
    error = coalesce(nullif(evaluation_mape, lit(0.0)), score)
    label = when(error <= reliable_mape, "reliable").otherwise("directional")
    return when(score < baseline_score, label).otherwise("low")


def _with_final_fit(
    windows_df: DataFrame, ar_order: Column, settings: ForecastSettings
) -> DataFrame:
    """Add the `fit` on the full window, and `is_modelled`, which is false if the fit is missing or failed."""
    train_sizes = when(is_all_positive(), array("points")).otherwise(
        array().cast("array<int>")
    )
    fitted_df = model.repartition_for_fitting(windows_df).withColumn(
        "fit", get(model.fit(ar_order, train_sizes, settings.horizon), 0)
    )
    is_valid_fit = col("fit.sigma2").isNotNull() & forall(
        concat("fit.drift", "fit.variance"), model.is_finite
    )
    return fitted_df.withColumn("is_modelled", is_valid_fit)


def _forecast_points(settings: ForecastSettings) -> Column:
    def build_forecast_point(horizon: Column) -> Column:
        return struct(
            horizon.alias("horizon"),
            shift_month("trained_through", horizon).alias("month"),
            *(
                clamp_dollars(value).alias(name)
                for name, value in model.bands(col("fit"), horizon).items()
            ),
            seasonal_naive(col("points") + horizon).alias("naive"),
        )

    forecast_horizons = when(col("is_modelled"), horizons(settings)).otherwise(
        array().cast("array<int>")
    )
    return transform(forecast_horizons, build_forecast_point)


def _build_metadata(settings: ForecastSettings) -> Column:
    def when_modelled(value: Column) -> Column:
        return when(col("is_modelled"), value)

    def build_horizon_map(metric: str) -> Column:
        return when_modelled(
            map_from_arrays("by_horizon.horizon", f"by_horizon.{metric}")
        )

    def format_flow_label(flow: str, arrow: str) -> Column:
        return concat(
            lit(f"{flow} ({settings.home_code} {arrow} "), "country_code", lit(")")
        )

    label = (
        when(col("series") == "imports", format_flow_label("Imports", "←"))
        .when(col("series") == "exports", format_flow_label("Exports", "→"))
        .otherwise("Total trade")
    )
    score = when_modelled(col("score"))
    baseline_score = when_modelled(col("baseline_score"))
    evaluation_mape = try_element_at(build_horizon_map("mape"), lit(EVALUATION_HORIZON))
    model_description = format_string(
        MODEL_DESCRIPTION_FORMAT, "ar_order", substring("train_start", 1, 4)
    )
    return struct(
        label.alias("label"),
        confidence(
            score, baseline_score, evaluation_mape, settings.reliable_mape
        ).alias("confidence"),
        when_modelled(model_description).otherwise("n/a").alias("model"),
        "trained_through",
        col("is_trimmed").alias("last_month_excluded_partial"),
        build_horizon_map("mape").alias("backtest_mape_by_horizon"),
        build_horizon_map("mae").alias("backtest_mae_by_horizon"),
        build_horizon_map("baseline_mape").alias("baseline_mape_by_horizon"),
        bround(score, 1).alias("backtest_mape_avg"),
        bround(baseline_score, 1).alias("baseline_mape_avg"),
        coalesce(score < baseline_score, lit(False)).alias("beats_baseline"),
        bround(nullif(evaluation_mape, lit(0.0)), 1).alias("mape_h3"),
    )
