"""Queries for each stage of the forecasting pipeline, from monthly series to forecasts with reliability labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from quayside.forecasting import backtest, outlook, seasonality, series
from quayside.forecasting.series import CHAPTER_SERIES_KEY, SERIES_KEY
from quayside.queries import sql
from quayside.queries.common import facts, write_and_read_back
from quayside.settings import ForecastSettings

SETTINGS = ForecastSettings()

# Typical coefficients for monthly seasonal data, used to forecast without fitting a model.
REFERENCE_MODEL_PARAMS = {"ar": 0.0, "ma": -0.4, "seasonal_ma": -0.6, "sigma2": 0.1**2}


def _load_trimmed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.trim_partial_month(
        series.build_partner_series(facts(spark, data_dir))
    )


def _load_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_training_windows(
        _load_trimmed_series(spark, data_dir), SETTINGS
    )


BILATERAL_SERIES_SQL = f"""
    SELECT country_code, series, month, actual, (row_number() OVER (own ORDER BY month))::INT AS position,
           {sql.add_months("min(month) OVER own", "count(*) OVER own - 1")} < max(month) OVER own AS has_gaps
    FROM (SELECT country_code, date AS month, {sql.FLOW_TOTALS} FROM trade_facts
          WHERE country_code IS NOT NULL GROUP BY ALL)
        UNPIVOT (actual FOR series IN (imports, exports, total))
    WINDOW own AS (PARTITION BY country_code, series)"""


def bilateral_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly import, export and total series for each partner."""
    return series.explode_series(series.build_partner_series(facts(spark, data_dir)))


PARTIAL_MONTH_TRIM_SQL = f"""
    WITH ends AS (
        SELECT country_code, series, position AS points, month AS last_month, actual AS last_actual,
               CASE WHEN position >= 6
                    THEN quantile_disc(actual, 0.5) OVER (own ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END
                   AS recent_median,
               lag(month) OVER own AS month_before
        FROM ({BILATERAL_SERIES_SQL})
        WINDOW own AS (PARTITION BY country_code, series ORDER BY month)
        QUALIFY lead(month) OVER own IS NULL)
    SELECT * EXCLUDE (month_before),
           coalesce(recent_median > 0 AND 2 * last_actual::HUGEINT < recent_median, false) AS is_trimmed,
           if(is_trimmed, month_before, last_month) AS trained_through
    FROM ends"""


def partial_month_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the latest month of each series appears incomplete and is excluded from training."""
    return _load_trimmed_series(spark, data_dir).drop("months", "actuals")


SEASONAL_ADJUSTMENT_SQL = f"""
    WITH points AS (
        SELECT country_code, series, month, actual, month[:4]::INT * 12 + month[6:]::INT AS n
        FROM ({BILATERAL_SERIES_SQL}) JOIN ({PARTIAL_MONTH_TRIM_SQL}) USING (country_code, series)
        WHERE month <= trained_through),
    trends AS (
        SELECT p.*, p.n % 12 AS season,
               CASE WHEN count(*) = 13 THEN sum(q.actual::HUGEINT * if(abs(q.n - p.n) = 6, 1, 2)) / 24 END AS trend
        FROM points p JOIN points q ON {sql.same("p", "q", "country_code, series")} AND abs(q.n - p.n) <= 6
        GROUP BY ALL),
    factors AS (
        SELECT country_code, series, season, avg(actual / trend) / avg(avg(actual / trend)) OVER own AS seasonal_factor
        FROM trends WHERE trend > 0
        GROUP BY country_code, series, season HAVING count(*) >= 2 AND avg(actual / trend) > 0
        WINDOW own AS (PARTITION BY country_code, series)
        QUALIFY count(*) OVER own = 12)
    SELECT country_code, series, month, actual, trend, seasonal_factor, actual / seasonal_factor AS adjusted
    FROM trends LEFT JOIN factors USING (country_code, series, season)"""


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend and seasonally adjusted values for each partner series."""
    return seasonality.seasonal_adjustment(_load_trimmed_series(spark, data_dir))


TRIMMED_POINTS = f"""
    SELECT country_code, series, month, actual, position
    FROM ({BILATERAL_SERIES_SQL}) JOIN ({PARTIAL_MONTH_TRIM_SQL}) USING (country_code, series)
    WHERE month <= trained_through"""

HISTORY_TAIL_SQL = f"""
    SELECT country_code, series, month, actual FROM ({TRIMMED_POINTS})
    QUALIFY row_number() OVER (PARTITION BY country_code, series ORDER BY month DESC) <= 36"""


def history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent history displayed alongside each forecast."""
    history = series.recent_history(SETTINGS.history_points)
    return _load_trimmed_series(spark, data_dir).select(*SERIES_KEY, inline(history))


SEASONAL_NAIVE_FORECAST_SQL = f"""
    WITH kept AS ({TRIMMED_POINTS}),
    steps AS (
        SELECT country_code, series, max(month) AS last_month, count(*) AS n, unnest(range(1, 7))::INT AS horizon
        FROM kept GROUP BY country_code, series)
    SELECT s.country_code, s.series, horizon, {sql.add_months("last_month", "horizon")} AS month,
           if(actual < 0, 0, actual) AS naive
    FROM steps s LEFT JOIN kept k ON {sql.same("s", "k", "country_code, series")} AND position = n + horizon - 12"""


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal-naive baseline forecast for each series, using the value 12 observations earlier."""
    return series.naive_forecast(_load_trimmed_series(spark, data_dir), SETTINGS)


BACKTEST_FOLDS_SQL = f"""
    WITH started AS (
        SELECT *, unnest(['2019-01', '2021-01']) AS train_start, unnest([49, 37]) AS first_fold,
               unnest([56, 44]) AS needed
        FROM ({TRIMMED_POINTS})),
    points AS (
        SELECT *, (row_number() OVER own)::INT AS n, min(actual) OVER own > 0 AS is_fittable,
               lag(actual, 12) OVER own AS naive
        FROM started WHERE month >= train_start
        WINDOW own AS (PARTITION BY country_code, series, train_start ORDER BY month)
        QUALIFY count(*) OVER (PARTITION BY country_code, series, train_start) >= needed)
    SELECT country_code, series, train_start, o.month AS origin_month, t.n - o.n AS horizon, o.n AS train_points,
           t.month AS target_month, t.actual, t.naive, o.is_fittable
    FROM points o JOIN points t USING (country_code, series, train_start)
    WHERE o.n >= o.first_fold AND t.n - o.n BETWEEN 1 AND 6"""


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expanding-window, rolling-origin folds used to evaluate the models for each series."""
    return backtest.folds(_load_training_windows(spark, data_dir), SETTINGS)


BASELINE_BACKTEST_SQL = f"""
    SELECT country_code, series, train_start, horizon, count(*)::INT AS samples,
           avg(abs(naive - actual)) AS baseline_mae, 100 * avg(abs(naive - actual) / actual) AS baseline_mape
    FROM ({BACKTEST_FOLDS_SQL}) WHERE is_fittable AND actual > 0 GROUP BY ALL"""


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal-naive error metrics for each series, used as the benchmark for candidate models."""
    return backtest.baseline_metrics(_load_training_windows(spark, data_dir), SETTINGS)


FORECAST_ELIGIBILITY_SQL = f"""
    SELECT country_code, series, (count(*) FILTER (month >= '2019-01'))::INT AS points_2019,
           (count(*) FILTER (month >= '2021-01'))::INT AS points_2021,
           CASE WHEN points_2019 < 56 AND points_2021 < 44 THEN 'too_short'
                WHEN points_2019 >= 56 AND min(actual) FILTER (month >= '2019-01') > 0 THEN 'ok'
                WHEN points_2021 >= 44 AND min(actual) FILTER (month >= '2021-01') > 0 THEN 'ok'
                ELSE 'non_positive' END AS status,
           max(month) AS trained_through, {sql.add_months("min(month)", "count(*) - 1")} < max(month) AS has_gaps
    FROM ({TRIMMED_POINTS}) GROUP BY country_code, series"""


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each series is eligible for forecasting, or the reason it is limited to history only."""
    return series.check_eligibility(_load_trimmed_series(spark, data_dir), SETTINGS)


def forecast_given_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sufficiently long, positive series using the reference coefficients, without fitting a model."""
    windows_df = outlook.select_longest_windows(
        _load_trimmed_series(spark, data_dir), SETTINGS
    )
    models_df = windows_df.withColumns(
        {name: lit(value) for name, value in REFERENCE_MODEL_PARAMS.items()}
    )
    return outlook.forecast_from_coefficients(models_df, SETTINGS)


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the candidate models for each series and return a table of their estimated coefficients."""
    return write_and_read_back(
        outlook.fit_candidate_models(_load_trimmed_series(spark, data_dir), SETTINGS),
        "models",
    ).drop("converged")


def backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate model and baseline errors for each rolling origin and horizon."""
    return backtest.compute_sample_errors(
        backtest.samples(_load_training_windows(spark, data_dir), SETTINGS)
    )


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate model's backtest accuracy by horizon, compared with the baseline."""
    return backtest.metrics(backtest_errors(spark, data_dir)).drop("origins")


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidate models and indicate which one is selected for each series."""
    return outlook.backtest_candidate_models(
        _load_trimmed_series(spark, data_dir), SETTINGS
    ).drop("by_horizon")


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empirical coverage of the 80% and 95% prediction intervals."""
    return backtest.coverage(
        backtest.samples(_load_training_windows(spark, data_dir), SETTINGS)
    )


def forecast_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous months that no model predicted, which may indicate shocks, one-off deals or load errors."""
    return backtest.find_anomalous_months(
        backtest.samples(_load_training_windows(spark, data_dir), SETTINGS)
    )


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-month forecasts with 80% and 95% prediction intervals, using the best model for each series."""
    return outlook.explode_forecasts(
        outlook.build_outlooks(_load_trimmed_series(spark, data_dir), SETTINGS)
    )


def forecast_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reliability label (reliable, directional or low), model and supporting metrics for each series."""
    return outlook.build_outlooks(
        _load_trimmed_series(spark, data_dir), SETTINGS
    ).select(*SERIES_KEY, "meta.*")


def partner_chapter_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-month forecasts with 95% prediction intervals per partner, flow and chapter."""
    trimmed_df = series.trim_partial_month(
        series.build_chapter_series(facts(spark, data_dir))
    )
    return outlook.forecast_with_airline_model(
        trimmed_df, CHAPTER_SERIES_KEY, SETTINGS
    ).drop("lower80", "upper80")
