"""Tests for diffs between publications and accuracy scoring of archived forecasts."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa

from quayside.cli import main
from quayside.plans.merge import import_store, merge_batches
from quayside.plans.monitor import diff_publications
from quayside.plans.publish import publish_reports
from quayside.queries import forecasts, jobs
from quayside.queries.sql import MERGED_STORE
from quayside.settings import Settings
from quayside.sources.names import LabelLookups
from tests.support import (
    assert_same_table,
    to_multiset,
    batches,
    connect_duckdb,
    fact,
    facts,
    month,
    run_queries,
)


def test_publication_diff_reports_added_revised_and_removed_rows(spark, tmp_path):
    old_rows = [
        fact("2024-01", value=5),
        fact("2024-01", code="CL", name="Chile", value=3),
    ]
    new_rows = [
        *old_rows,
        fact("2024-02", code="CL", name="Chile", province="QC", value=4),
    ]
    for site, rows in {"old": old_rows, "site": new_rows}.items():
        publish_reports(
            facts(spark, *rows),
            LabelLookups.default(spark),
            str(tmp_path / site),
            Settings(top_n=1),
        )

    main(
        [
            "changes",
            f"--warehouse={tmp_path}",
            f"--old-site={tmp_path}/old",
            f"--output={tmp_path}/changes",
        ]
    )

    changes_df = spark.read.parquet(f"{tmp_path}/changes").filter(
        "dataset NOT LIKE '%commodities%'"
    )
    assert to_multiset(
        changes_df,
        "dataset",
        "date",
        "member",
        "change_type",
        "imports_before",
        "imports_after",
    ) == to_multiset(
        [
            ("monthly", "2024-02", None, "added", None, 4),
            ("countries", None, "Chile", "revised", 3, 7),
            ("countries_monthly", "2024-01", "Brazil", "removed", 5, None),
            ("countries_monthly", "2024-01", "Chile", "added", None, 3),
            ("countries_monthly", "2024-02", "Chile", "added", None, 4),
            ("provinces", None, "ON", "revised", 8, 8),
            ("provinces", None, "QC", "added", None, 4),
            ("provinces_monthly", "2024-02", "QC", "added", None, 4),
        ]
    )
    assert (
        diff_publications(spark, f"{tmp_path}/site", f"{tmp_path}/site").collect() == []
    )


def test_published_forecasts_are_scored_against_updated_actuals(spark, sample_dir):
    results = run_queries(
        spark,
        sample_dir,
        jobs.published_forecast_accuracy,
        forecasts.forecast_table,
        forecasts.forecast_meta,
    )
    connection = connect_duckdb(sample_dir)
    for name, table in (
        results | {"trade_facts": pa.table(connection.sql(MERGED_STORE))}
    ).items():
        connection.from_arrow(table).create_view(name)
    expected = connection.sql(f"""
        SELECT country_code, series, horizon, month, confidence, forecast, lower80, upper80, lower95, upper95, naive,
               actual, if(actual > 0, 100 * abs(forecast - actual) / actual, NULL) AS ape,
               if(actual > 0, 100 * abs(naive - actual) / actual, NULL) AS baseline_ape,
               actual BETWEEN lower80 AND upper80 AS in_band80, actual BETWEEN lower95 AND upper95 AS in_band95
        FROM forecast_table JOIN forecast_meta USING (country_code, series)
        JOIN ({forecasts.BILATERAL_SERIES_SQL}) USING (country_code, series, month)
        JOIN ({forecasts.PARTIAL_MONTH_TRIM_SQL}) ends USING (country_code, series)
        WHERE month <= ends.trained_through""")
    assert len(results["published_forecast_accuracy"]) > 0
    assert_same_table(results["published_forecast_accuracy"], pa.table(expected))


def test_scoring_includes_outlier_actuals_and_excludes_partial_last_month(
    spark, warehouse, tmp_path
):
    warehouse_arg = f"--warehouse={Path(warehouse.site_dir).parent}"
    import_store(
        warehouse.store,
        facts(spark, *(fact(month(n), value=1000 + n % 12 + n % 7) for n in range(60))),
    )
    main(["keep-forecasts", warehouse_arg, f"--output={tmp_path}/kept"])
    actuals = {48: 5, 60: 2012, 61: 0, 62: -7, 64: 1000, 65: 1000, 66: 1000}
    merge_batches(
        warehouse.store,
        batches(spark, *(("a", n, *fact(month(n), value=actuals[n])) for n in actuals)),
    )
    main(
        [
            "score-forecasts",
            warehouse_arg,
            f"--kept={tmp_path}/kept",
            f"--output={tmp_path}/scores",
        ]
    )
    import_store(
        warehouse.store,
        facts(spark, *(fact(month(n), value=1000 if n < 61 else 9) for n in range(62))),
    )
    main(
        [
            "score-forecasts",
            warehouse_arg,
            f"--kept={tmp_path}/kept",
            f"--output={tmp_path}/trimmed",
        ]
    )

    scores_df = spark.read.parquet(f"{tmp_path}/scores").filter("series = 'imports'")
    assert to_multiset(scores_df, "horizon") == to_multiset(
        [(1,), (2,), (3,), (5,), (6,)]
    )
    assert to_multiset(
        scores_df.filter("horizon < 4"), "naive", "actual", "baseline_ape", "in_band95"
    ) == to_multiset(
        [(1006, 2012, 50.0, False), (1001, 0, None, False), (1003, -7, None, False)]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/trimmed"), "horizon"
    ) == to_multiset([(1,), (1,)])
