"""Tests for the physical plan properties that keep queries scalable."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest

from quayside.operators.upsert import as_baseline_rows, upsert_latest
from quayside.queries import (
    dashboard,
    forecasts,
    ingest,
    products,
    quality,
    reports,
    store,
)
from quayside.queries.common import facts, staged
from tests.support import count_scanned_rows

LAZY_QUERIES = [
    reports.report_countries_monthly,
    reports.report_commodities_monthly,
    reports.report_provinces,
    reports.report_provinces_commodities,
    dashboard.overview,
    dashboard.opportunity_matrix,
    dashboard.province_demand,
    dashboard.growth_contributions,
    dashboard.reexport_share,
    store.monthly_vintages,
    store.withdrawn_keys,
    quality.reconcile_provinces,
    products.new_and_lost_products,
    products.dominant_lanes,
    forecasts.backtest_folds,
]


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        " ".join(get_plan_operators(query(spark, sample_dir))),
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = explain_plan(
        dashboard.period_breakdowns(spark, sample_dir, "2024-01", "2024-03")
    )
    assert "GreaterThanOrEqual(date,2024-01)" in plan and "country_code" not in plan
    plan = explain_plan(products.subheading_balance(spark, sample_dir))
    assert (
        "LessThanOrEqual(hs10,9999999999)" in plan
        and "LessThanOrEqual(hs8,99999999)" in plan
    )
    assert "province" not in plan and "partner_state" not in plan


@pytest.mark.parametrize(
    "query, table, passes",
    [
        (products.partner_top_products, "import_lines", 1),
        (products.dominant_lanes, "import_lines", 2),
        (quality.additivity_audit, "export_lines", 1),
        (quality.late_line_overwrites, "import_lines", 1),
    ],
)
def test_line_tables_have_no_redundant_scans(spark, sample_dir, query, table, passes):
    counts = count_scanned_rows(spark, lambda: query(spark, sample_dir).toArrow())
    assert (
        counts[table]
        == passes * pq.read_metadata(f"{sample_dir}/{table}.parquet").num_rows
    )


def test_export_split_shuffles_once_after_partial_aggregation(spark, sample_dir):
    operators = get_plan_operators(ingest.export_residual_split(spark, sample_dir))
    assert (
        operators.count("Exchange") == 1
        and operators[operators.index("Exchange") - 1] == "HashAggregate"
    )


def test_upsert_drops_superseded_rows_before_single_shuffle(spark, sample_dir):
    operators = get_plan_operators(
        upsert_latest(
            as_baseline_rows(facts(spark, sample_dir)), staged(spark, sample_dir)
        )
    )
    assert (
        operators.count("Exchange") == 1
        and operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    )


@pytest.mark.parametrize(
    "query, passes",
    [
        (forecasts.backtest_errors, 1),
        (forecasts.partner_chapter_forecasts, 1),
        (forecasts.forecast_table, 2),
    ],
)
def test_no_model_is_fitted_twice(spark, sample_dir, query, passes):
    assert (
        get_plan_operators(query(spark, sample_dir)).count("ArrowEvalPython") == passes
    )
