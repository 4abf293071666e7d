"""Tests for model fitting, backtests and forecasts against a dense reference model and held-out data."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import avg, col, sqrt, transform, when

from quayside.forecasting import backtest, likelihood, outlook, series
from quayside.plans.forecast import publish_all_forecasts, publish_forecast
from quayside.queries import forecasts, jobs
from quayside.settings import ForecastSettings, Settings, TrainingStart
from tests import dense_model
from tests.support import (
    assert_same_table,
    to_multiset,
    connect_duckdb,
    fact,
    facts,
    create_df,
    month,
    run_queries,
)

SETTINGS = ForecastSettings()
BANDS = {
    "forecast": 0,
    "lower80": -1.281552,
    "upper80": 1.281552,
    "lower95": -1.959964,
    "upper95": 1.959964,
}
FITTED_QUERIES = (
    jobs.publish_all_forecasts,
    jobs.publish_forecast,
    forecasts.forecast_table,
    forecasts.forecast_meta,
    forecasts.model_selection,
    forecasts.backtest_errors,
    forecasts.backtest_metrics,
    forecasts.interval_coverage,
    forecasts.forecast_surprises,
    forecasts.sarima_fit,
    forecasts.partner_chapter_forecasts,
    forecasts.forecast_given_coefficients,
)


def make_import_facts(spark, values_by_partner: dict):
    rows = [
        fact(month(index), code=code, value=int(value))
        for code, values in values_by_partner.items()
        for index, value in enumerate(values)
    ]
    return facts(spark, *rows)


def make_import_series(spark, values_by_partner: dict):
    series_df = series.build_partner_series(make_import_facts(spark, values_by_partner))
    return series.trim_partial_month(series_df.filter("series = 'imports'"))


def simulate_series(
    rng, n_points: int, ar=0.0, ma=-0.4, seasonal_ma=-0.6, sigma=0.03
) -> np.ndarray:
    differenced = np.linalg.cholesky(
        dense_model.covariance_matrix(n_points - 13, ar, ma, seasonal_ma)
    ) @ rng.normal(0, sigma, n_points - 13)
    log_values = list(20 + 0.2 * np.sin(np.arange(13) * np.pi / 6))
    for value in differenced:
        log_values.append(value + log_values[-1] + log_values[-12] - log_values[-13])
    return np.rint(np.exp(log_values))


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            *(row[key] for key in keys),
            row.get("horizon"),
            row.get("month"),
        ),
    ):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.fixture(scope="module")
def db(spark, data_dir):
    """Return a DuckDB connection with the input tables and a result view named after each of FITTED_QUERIES."""
    connection = connect_duckdb(data_dir)
    for name, result in run_queries(spark, data_dir, *FITTED_QUERIES).items():
        connection.from_arrow(result).create_view(name)
    connection.sql(f"CREATE TABLE kept AS {forecasts.TRIMMED_POINTS}")
    return connection


def fetch_dicts(db, sql: str) -> list[dict]:
    return pa.table(db.sql(sql)).to_pylist()


def fetch_rows(db, view_name: str) -> list[Row]:
    return [Row(**row) for row in fetch_dicts(db, f"FROM {view_name}")]


def fetch_series_values(
    db, row: dict, start_month: str, end_month: str = "9999"
) -> list[int]:
    sql = "SELECT actual FROM kept WHERE country_code = ? AND series = ? AND month BETWEEN ? AND ? ORDER BY month"
    return [
        value
        for (value,) in db.execute(
            sql, [row["country_code"], row["series"], start_month, end_month]
        ).fetchall()
    ]


def test_fixed_coefficient_forecasts_match_gaussian_conditioning(db):
    forecasts_by_series = group_rows(
        fetch_dicts(db, "FROM forecast_given_coefficients"), "country_code", "series"
    )
    eligible_sql = """SELECT country_code, series FROM kept WHERE month >= '2019-01'
                GROUP BY ALL HAVING count(*) >= 56 AND min(actual) > 0"""
    assert forecasts_by_series and set(forecasts_by_series) == set(
        db.sql(eligible_sql).fetchall()
    )
    for rows in forecasts_by_series.values():
        mean, stddev = dense_model.log_forecast(
            fetch_series_values(db, rows[0], "2019-01"), (0.0, -0.4, -0.6), 0.01
        )
        for name, z in BANDS.items():
            np.testing.assert_allclose(
                [row[name] for row in rows], np.exp(mean + z * stddev), rtol=1e-9
            )


def test_fits_report_and_maximise_exact_likelihood(db):
    candidates_sql = """
        SELECT country_code, series, start, unnest([0, 1])
        FROM (SELECT *, unnest(['2019-01', '2021-01']) AS start, unnest([56, 44]) AS needed FROM kept)
        WHERE month >= start GROUP BY 1, 2, 3 HAVING count(*) >= min(needed) AND min(actual) > 0"""
    fits = fetch_dicts(db, "FROM sarima_fit")
    assert to_multiset([tuple(fit.values())[:4] for fit in fits]) == to_multiset(
        db.sql(candidates_sql).fetchall()
    )
    for fit in fits:
        differenced = dense_model.seasonal_difference(
            fetch_series_values(db, fit, fit["train_start"])
        )
        coefficients, sigma2 = (
            np.array([fit["ar"], fit["ma"], fit["seasonal_ma"]]),
            fit["sigma2"],
        )
        assert fit["points"] == len(differenced) + 13 and (
            abs(fit["ar"]) < 1 if fit["ar_order"] else fit["ar"] == 0
        )
        if not differenced.any():
            assert (*coefficients, sigma2, fit["loglik"]) == (0, 0, 0, 0, None)
            continue
        assert fit["loglik"] == pytest.approx(
            dense_model.loglik(differenced, coefficients, sigma2), abs=1e-6
        )
        perturbed = [
            coefficients + step * unit
            for unit in np.eye(3)[1 - fit["ar_order"] :]
            for step in (0.01, -0.01)
        ]
        alternatives = [(point, sigma2) for point in perturbed if abs(point[0]) < 1]
        alternatives += [
            (coefficients, sigma2 * 1.01),
            (coefficients, sigma2 * 0.99),
            (np.zeros(3), None),
        ]
        assert (
            max(dense_model.loglik(differenced, *params) for params in alternatives)
            < fit["loglik"] + 1e-3
        )


def test_backtest_samples_match_fittable_folds_with_positive_target(db):
    join_keys = "country_code, series, train_start, ar_order, origin_month, horizon"
    expected_sql = f"""
        SELECT {join_keys}, f.target_month, f.actual, predicted, abs(predicted - f.actual) AS abs_error,
               100 * abs(predicted - f.actual) / f.actual AS ape, 100 * abs(naive - f.actual) / f.actual AS baseline_ape
        FROM (SELECT *, unnest([0, 1]) AS ar_order FROM ({forecasts.BACKTEST_FOLDS_SQL})) f
        LEFT JOIN backtest_errors USING ({join_keys}) WHERE is_fittable AND f.actual > 0"""
    assert_same_table(
        pa.table(db.sql("FROM backtest_errors")), pa.table(db.sql(expected_sql))
    )
    assert not fetch_dicts(
        db,
        "FROM backtest_errors WHERE NOT coalesce(predicted > 0 AND isfinite(predicted), false)",
    )


def test_backtest_predictions_match_reference_model(db):
    folds = group_rows(
        fetch_dicts(db, "FROM backtest_errors"), *backtest.CANDIDATE_KEY, "origin_month"
    )
    log_errors = []
    for fold in random.Random(0).sample(list(folds.values()), 40):
        first_row = fold[0]
        train_values = fetch_series_values(
            db, first_row, first_row["train_start"], first_row["origin_month"]
        )
        mean, _ = dense_model.fit_and_forecast(train_values, first_row["ar_order"])
        log_errors += [
            abs(np.log(row["predicted"]) - mean[row["horizon"] - 1]) for row in fold
        ]
    assert np.mean(np.array(log_errors) < 0.05) >= 0.95 and np.median(log_errors) < 1e-3


METRICS_SQL = """
    SELECT country_code, series, train_start, ar_order, horizon, count(*)::INT AS samples, avg(ape) AS mape,
           avg(abs_error) AS mae, avg(baseline_ape) AS baseline_mape
    FROM backtest_errors GROUP BY ALL"""


def test_backtest_metrics_equal_mean_errors(db):
    assert_same_table(
        pa.table(db.sql("FROM backtest_metrics")), pa.table(db.sql(METRICS_SQL))
    )


def test_selects_model_with_lowest_mean_mape_across_horizons(db):
    candidate_keys = "country_code, series, train_start, ar_order"
    expected_sql = f"""
        SELECT *, row_number() OVER (PARTITION BY country_code, series ORDER BY score, train_start, ar_order) = 1
                      AS is_chosen
        FROM (SELECT {candidate_keys}, count(DISTINCT origin_month)::INT AS folds FROM backtest_errors GROUP BY ALL)
        JOIN (SELECT {candidate_keys}, avg(mape ORDER BY horizon) AS score, avg(baseline_mape) AS baseline_score
              FROM ({METRICS_SQL}) GROUP BY ALL) USING ({candidate_keys})"""
    assert_same_table(
        pa.table(db.sql("FROM model_selection")), pa.table(db.sql(expected_sql))
    )


def test_forecasts_use_selected_model_refitted_on_full_training_window(db):
    expected_sql = f"""
        SELECT country_code, series, horizon, month, train_start, ar_order, naive
        FROM ({forecasts.SEASONAL_NAIVE_FORECAST_SQL})
        JOIN ({forecasts.FORECAST_ELIGIBILITY_SQL}) USING (country_code, series)
        JOIN model_selection USING (country_code, series) WHERE status = 'ok' AND is_chosen"""
    assert_same_table(
        pa.table(db.sql("FROM forecast_table")).drop(list(BANDS)),
        pa.table(db.sql(expected_sql)),
    )
    forecasts_with_fits = fetch_dicts(
        db,
        "FROM forecast_table JOIN sarima_fit USING (country_code, series, train_start, ar_order)",
    )
    for rows in group_rows(forecasts_with_fits, "country_code", "series").values():
        fit = rows[0]
        coefficients = fit["ar"], fit["ma"], fit["seasonal_ma"]
        mean, stddev = dense_model.log_forecast(
            fetch_series_values(db, fit, fit["train_start"]), coefficients, 1.0
        )
        for name, z in BANDS.items():
            expected_amounts = np.minimum(
                np.exp(mean + z * stddev * np.sqrt(fit["sigma2"])), 2.0**63
            )
            np.testing.assert_allclose(
                [row[name] for row in rows], expected_amounts, rtol=1e-7, atol=0.501
            )


def test_metadata_describes_selected_model(db):
    meta_rows = fetch_dicts(
        db,
        f"""SELECT m.*, t.trained_through AS last_kept, is_trimmed, status, train_start, ar_order, score, baseline_score
            FROM forecast_meta m FULL JOIN ({forecasts.PARTIAL_MONTH_TRIM_SQL}) t USING (country_code, series)
            JOIN ({forecasts.FORECAST_ELIGIBILITY_SQL}) USING (country_code, series)
            LEFT JOIN (FROM model_selection WHERE is_chosen) USING (country_code, series)""",
    )
    metrics_by_candidate = group_rows(
        fetch_dicts(db, METRICS_SQL), *backtest.CANDIDATE_KEY
    )
    for meta in meta_rows:
        code, score = meta["country_code"], meta["score"]
        labels = {
            "imports": f"Imports (CA ← {code})",
            "exports": f"Exports (CA → {code})",
            "total": "Total trade",
        }
        assert meta["label"] == labels[meta["series"]]
        assert (meta["trained_through"], meta["last_month_excluded_partial"]) == (
            meta["last_kept"],
            meta["is_trimmed"],
        )
        if meta["status"] != "ok":
            assert (meta["confidence"], meta["model"], meta["beats_baseline"]) == (
                "low",
                "n/a",
                False,
            )
            assert all(
                meta[name] is None for name in meta if "mape" in name or "mae" in name
            )
            continue
        model_metrics = metrics_by_candidate[
            tuple(meta[key] for key in backtest.CANDIDATE_KEY)
        ]
        for name, metric in {
            "backtest_mape": "mape",
            "backtest_mae": "mae",
            "baseline_mape": "baseline_mape",
        }.items():
            assert dict(meta[f"{name}_by_horizon"]) == pytest.approx(
                {row["horizon"]: row[metric] for row in model_metrics}
            )
        start_year = meta["train_start"][:4]
        mape_h3 = model_metrics[2]["mape"]
        assert (
            meta["model"]
            == f"SARIMAX({meta['ar_order']}, 1, 1)x(0, 1, 1, 12) on log, train from {start_year}"
        )
        assert meta["backtest_mape_avg"] == pytest.approx(round(score, 1))
        assert meta["baseline_mape_avg"] == pytest.approx(
            round(meta["baseline_score"], 1)
        )
        assert meta["mape_h3"] == (
            pytest.approx(round(mape_h3, 1)) if mape_h3 else None
        )
        assert meta["beats_baseline"] == (score < meta["baseline_score"])
        confidence_from_mape = "reliable" if (mape_h3 or score) <= 15 else "directional"
        assert meta["confidence"] == (
            confidence_from_mape if meta["beats_baseline"] else "low"
        )


def test_documents_nest_history_forecast_and_metadata(db):
    history_by_series = group_rows(
        fetch_dicts(db, forecasts.HISTORY_TAIL_SQL), *series.SERIES_KEY
    )
    forecasts_by_series = group_rows(
        fetch_dicts(db, "FROM forecast_table"), *series.SERIES_KEY
    )
    meta_by_series = group_rows(
        fetch_dicts(db, "FROM forecast_meta"), *series.SERIES_KEY
    )

    def build_expected_entry(*key: str) -> dict:
        meta = {
            name: value
            for name, value in meta_by_series[key][0].items()
            if name not in series.SERIES_KEY
        }
        horizon_maps = {
            name: {str(h): v for h, v in value}
            for name, value in meta.items()
            if isinstance(value, list)
        }
        return {
            "history": [
                {name: row[name] for name in ("month", "actual")}
                for row in history_by_series[key]
            ],
            "forecast": [
                {name: row[name] for name in ("month", *BANDS, "naive")}
                for row in forecasts_by_series[key]
            ],
            "meta": meta | horizon_maps,
        }

    published = fetch_rows(db, "publish_all_forecasts")
    assert sorted(row.country_code for row in published) == sorted(
        {code for code, _ in meta_by_series}
    )
    for row in published:
        document = json.loads(row.document)
        assert list(document["series"].items()) == [
            (n, build_expected_entry(row.country_code, n)) for n in series.SERIES_NAMES
        ]
        assert (
            document["metadata"]["partner"],
            document["metadata"]["horizon_months"],
        ) == (row.country_code, 6)
        for kind in ("history", "forecast"):
            assert row[f"{kind}_points"] == sum(
                len(entry[kind]) for entry in document["series"].values()
            )

    expected_points = [
        (
            name,
            point["month"],
            kind,
            *map(point.get, ("actual", *BANDS, "naive")),
            entry["meta"]["confidence"],
        )
        for name in series.SERIES_NAMES
        for entry in [build_expected_entry("BR", name)]
        for kind in ("history", "forecast")
        for point in entry[kind]
    ]
    assert to_multiset(fetch_rows(db, "publish_forecast")) == to_multiset(
        expected_points
    )


def test_chapter_forecasts_match_reference_model(db):
    chapter_series_sql = """
        SELECT country_code, trade_type, hs2, list(date ORDER BY date), list(amount ORDER BY date)
        FROM (SELECT country_code, trade_type, hs2, date, sum(value_cad) AS amount FROM trade_facts GROUP BY ALL)
        WHERE country_code IS NOT NULL AND hs2 IS NOT NULL AND trade_type IN ('Import', 'Export') GROUP BY ALL"""
    forecasts_by_series = group_rows(
        fetch_dicts(db, "FROM partner_chapter_forecasts"), *series.CHAPTER_SERIES_KEY
    )
    assert forecasts_by_series
    for *key, months, values in db.sql(chapter_series_sql).fetchall():
        if len(values) >= 6 and max(2 * values[-1], 0) < np.median(values[-4:-1]):
            months, values = months[:-1], values[:-1]
        values = [value for date, value in zip(months, values) if date >= "2019-01"]
        if len(values) >= 56 and min(values) > 0:
            rows = forecasts_by_series.pop(tuple(key))
            mean, _ = dense_model.fit_and_forecast(values, 0)
            np.testing.assert_allclose(
                [row["forecast"] for row in rows], np.exp(mean), rtol=0.02, atol=0.501
            )
            assert [row["month"] for row in rows] == [
                str(np.datetime64(months[-1]) + h) for h in range(1, 7)
            ]
            assert [row["naive"] for row in rows] == values[-12:-6]
            assert all(
                0 <= row["lower95"] <= row["forecast"] <= row["upper95"] for row in rows
            )
    assert not forecasts_by_series


def test_interval_coverage_includes_all_backtest_samples(db):
    coverage_rows = fetch_rows(db, "interval_coverage")
    counts_sql = "SELECT series, train_start, ar_order, horizon, count(*) FROM backtest_errors GROUP BY ALL"
    assert to_multiset([row[:5] for row in coverage_rows]) == to_multiset(
        db.sql(counts_sql).fetchall()
    )
    assert all(0 <= row.coverage80 <= row.coverage95 <= 1 for row in coverage_rows)


def test_prediction_intervals_achieve_nominal_coverage(spark):
    rng = np.random.default_rng(0)
    series_df = make_import_series(
        spark, {f"P{n}": simulate_series(rng, 100) for n in range(40)}
    )
    coverage_df = backtest.coverage(
        backtest.samples(series.build_training_windows(series_df, SETTINGS), SETTINGS)
    )
    assert coverage_df.agg(
        avg("coverage80"), avg("coverage95")
    ).first() == pytest.approx((0.80, 0.95), abs=0.04)


def test_detects_injected_anomalies_with_few_false_positives(spark):
    rng = np.random.default_rng(5)
    shocked = simulate_series(rng, 90)
    periodic = [100 + index % 12 for index in range(60)]
    shocked[[60, 85]] *= [2, 0.4]
    series_df = make_import_series(
        spark, {"A": shocked, "B": periodic, "C": [0] * 70, "D": [5]}
    )
    anomalies_df = backtest.find_anomalous_months(
        backtest.samples(series.build_training_windows(series_df, SETTINGS), SETTINGS)
    )
    anomalies = to_multiset(
        anomalies_df, "country_code", "month", "direction", "models"
    )
    assert {("A", month(60), "above", 2), ("A", month(85), "below", 4)} <= set(
        anomalies
    )
    assert len(anomalies) <= 6 and {code for code, *_ in anomalies} == {"A"}


def test_anomalies_are_above_or_below_all_model_predictions(db):
    predictions = group_rows(
        fetch_dicts(db, "FROM backtest_errors WHERE horizon = 1"),
        *series.SERIES_KEY,
        "target_month",
    )
    anomalies = fetch_rows(db, "forecast_surprises")
    assert 0 < len(anomalies) < 0.2 * len(predictions)
    for row in anomalies:
        samples = predictions[row.country_code, row.series, row.month]
        assert row.models == len(samples) and all(
            row.lower95 <= sample["predicted"] <= row.upper95 for sample in samples
        )
        assert (
            samples[0]["actual"] > row.upper95
            if row.direction == "above"
            else samples[0]["actual"] < row.lower95
        )


def test_known_coefficients_are_recovered(spark):
    rng = np.random.default_rng(1)
    series_df = make_import_series(
        spark,
        {f"P{n}": simulate_series(rng, 300, 0.5, 0.3, -0.6, 0.01) for n in range(20)},
    )
    fits_df = outlook.fit_candidate_models(series_df, SETTINGS).filter(
        "ar_order = 1 AND train_start = '2019-01'"
    )
    means = fits_df.agg(
        *map(avg, ("ar", "ma", "seasonal_ma")), sqrt(avg("sigma2")) * 100
    ).first()
    assert means == pytest.approx((0.5, 0.3, -0.6, 1.0), abs=0.04)


def test_predictions_have_no_leakage_from_future_data_or_other_partners(spark):
    rng = np.random.default_rng(2)
    values = simulate_series(rng, 70)
    revised = np.concatenate([values[:60], values[60:] * 3, values[-5:] * 3])

    def get_predictions_before_cutoff(values_by_partner: dict):
        samples_df = backtest.samples(
            series.build_training_windows(
                make_import_series(spark, values_by_partner), SETTINGS
            ),
            SETTINGS,
        )
        before_cutoff_df = samples_df.filter(
            (col("country_code") == "A") & (col("origin_month") < month(60))
        )
        return to_multiset(
            before_cutoff_df, *backtest.CANDIDATE_KEY, "origin_month", "horizon", *BANDS
        )

    expected = get_predictions_before_cutoff({"A": values})
    assert expected and expected == get_predictions_before_cutoff(
        {"A": revised} | {f"P{n}": simulate_series(rng, 90) for n in range(20)}
    )


def test_fit_failure_does_not_affect_other_series(spark):
    values = simulate_series(np.random.default_rng(6), 60)
    series_df = make_import_series(spark, {"A": values, "B": values})
    # Inject a null that the aggregation cannot produce: it passes the positivity check and becomes NaN.
    actuals_with_null = transform(
        "actuals",
        lambda actual, index: when(
            (index != 20) | (col("country_code") == "A"), actual
        ),
    )
    valid_row, failed_row = (
        outlook.build_outlooks(
            series_df.withColumn("actuals", actuals_with_null), SETTINGS
        )
        .orderBy("country_code")
        .collect()
    )
    assert len(valid_row.forecast) == 6
    assert (
        failed_row.forecast,
        failed_row.meta.confidence,
        failed_row.meta.model,
        len(failed_row.history),
    ) == ([], "low", "n/a", 36)


def test_last_point_is_trimmed_only_below_half_of_recent_median(spark):
    cases = {
        "below half": [100] * 5 + [49],
        "exactly half": [100] * 5 + [50],
        "too short": [100] * 4 + [1],
        "below half of an odd median": [101] * 5 + [50],
        "median not positive": [0] * 5 + [-1],
    }
    trimmed_cases = {
        row.country_code
        for row in make_import_series(spark, cases).filter("is_trimmed").collect()
    }
    assert trimmed_cases == {"below half", "below half of an odd median"}


def test_training_start_requires_at_least_seven_folds(spark):
    rng = np.random.default_rng(3)
    scores_df = outlook.backtest_candidate_models(
        make_import_series(
            spark, {"A": simulate_series(rng, 55), "B": simulate_series(rng, 56)}
        ),
        SETTINGS,
    )
    assert to_multiset(
        scores_df, "country_code", "train_start", "folds"
    ) == to_multiset([("B", "2019-01", 7)] * 2)


def test_confidence_labels(spark):
    cases = {
        (10.0, 10.0, 5.0): "low",
        (10.0, 12.0, 15.0): "reliable",
        (10.0, 12.0, 15.1): "directional",
        (16.0, 20.0, 0.0): "directional",
        (14.0, 20.0, None): "reliable",
        (None, None, None): "low",
    }
    scores_df = create_df(
        spark, list(cases), "score double, baseline double, third double"
    )
    labelled_df = scores_df.withColumn(
        "label", outlook.confidence(*map(col, scores_df.columns), 15.0)
    )
    assert {row[:3]: row.label for row in labelled_df.collect()} == cases


def test_settings_control_horizon_history_and_candidate_models(spark):
    settings = ForecastSettings(
        12, history_points=4, starts=(TrainingStart("2019-06", 30),), ar_orders=(1,)
    )
    series_df = make_import_series(
        spark, {"A": simulate_series(np.random.default_rng(4), 45)}
    )
    (result,) = outlook.build_outlooks(series_df, settings).collect()
    assert (result.train_start, result.ar_order, len(result.history)) == (
        "2019-06",
        1,
        4,
    )
    assert [step.month for step in result.forecast] == [
        month(index) for index in range(45, 57)
    ]
    with pytest.raises(ValueError):
        ForecastSettings(horizon=13)


def test_publish_skips_missing_store_and_marks_partner_without_data_low_confidence(
    spark, tmp_path
):
    settings = Settings(now=datetime(2026, 1, 2, 3, 4, 5), partner="QQ")
    assert publish_forecast(None, str(tmp_path), settings) is None and not list(
        tmp_path.iterdir()
    )

    text = Path(
        publish_forecast(facts(spark, fact()), str(tmp_path), settings)
    ).read_text("utf-8")

    document = json.loads(text)
    assert text == json.dumps(document, separators=(",", ":"), ensure_ascii=False)
    assert document["metadata"]["generated_at"] == "2026-01-02T03:04:05Z"
    entries = [
        (entry["history"], entry["forecast"], entry["meta"]["confidence"])
        for entry in document["series"].values()
    ]
    assert entries == [([], [], "low")] * 3


def test_fit_reports_non_convergence_at_max_iterations(monkeypatch):
    fit_args = (
        np.random.default_rng(0).normal(size=(50, 1)),
        np.array([50]),
        np.array([[0.8, 0.8]]),
    )
    assert likelihood.maximise_likelihood(*fit_args)[1].tolist() == [True]
    monkeypatch.setattr(likelihood, "MAX_ITERATIONS", 2)
    coefficients, converged = likelihood.maximise_likelihood(*fit_args)
    assert converged.tolist() == [False] and np.isfinite(coefficients).all()


def test_publish_replaces_previous_documents_and_prevents_path_traversal(
    spark, tmp_path
):
    for values_by_partner in ({"BR": [1], "GONE": [1]}, {"BR": [2], "../x": [2]}):
        output_dir = Path(
            publish_all_forecasts(
                make_import_facts(spark, values_by_partner), str(tmp_path), Settings()
            )
        )
    assert json.loads(output_dir.with_name("current.json").read_bytes()) == {
        "folder": output_dir.name
    }
    documents = {
        path.name: json.loads(path.read_bytes()) for path in output_dir.iterdir()
    }
    assert set(documents) == {"forecast_BR.json", "forecast_..%2Fx.json"}
    assert {
        document["series"]["total"]["history"][0]["actual"]
        for document in documents.values()
    } == {2}
