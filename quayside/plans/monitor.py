"""Monitoring jobs that diff published datasets and measure forecast accuracy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from quayside.forecasting.outlook import build_outlooks
from quayside.forecasting.series import (
    SERIES_KEY,
    build_partner_series,
    explode_series,
    trim_partial_month,
)
from quayside.operators.conform import conform_facts
from quayside.operators.reports import AMOUNT_COLUMNS
from quayside.plans.publish import read_dataset
from quayside.session import materialize
from quayside.settings import ForecastSettings

COMPARED_DATASETS = (
    "monthly",
    "countries",
    "countries_monthly",
    "commodities",
    "commodities_monthly",
    "provinces",
    "provinces_commodities",
    "provinces_monthly",
    "provinces_commodities_monthly",
)
# Union of the fields of all compared datasets. Fields missing from a dataset are read as null.
RECORD_SCHEMA = (
    "date string, partner string, code string, commodity string, hs2 string, name string, imports bigint, "
    "exports bigint, total bigint, balance bigint, period_start string, period_end string"
)


def diff_publications(
    spark: SparkSession, old_site_dir: str, new_site_dir: str
) -> DataFrame:
    """Return the records `added`, `revised` or `removed` between two publications, with before and after amounts.

    Records are keyed by dataset, `date`, `member` (the first non-null of partner, province and commodity) and `hs2`.
    A change to any other field is a revision; row order is ignored. A dataset missing from a site is treated as empty.
    """

    def read_records(side: str, site_dir: str, name: str) -> DataFrame:
        return read_dataset(spark, site_dir, name, RECORD_SCHEMA).select(
            lit(name).alias("dataset"),
            "date",
            coalesce("partner", "code", "commodity").alias("member"),
            "hs2",
            lit(side).alias("side"),
            struct("*").alias("record"),
        )

    keys = ("dataset", "date", "member", "hs2")
    sites = {"before": old_site_dir, "after": new_site_dir}
    unioned = reduce(
        DataFrame.union,
        (
            read_records(*site, name)
            for site in sites.items()
            for name in COMPARED_DATASETS
        ),
    )
    paired = unioned.groupBy(*keys).agg(
        *(
            F.max(when(col("side") == side, unioned.record)).alias(side)
            for side in sites
        )
    )
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("revised")
    )
    amounts = (
        col(side)[flow].alias(f"{flow}_{side}")
        for side in sites
        for flow in AMOUNT_COLUMNS
    )
    return paired.filter(~equal_null("before", "after")).select(
        *keys, change_type.alias("change_type"), *amounts
    )


def keep_forecasts(store: DataFrame, path: str, settings: ForecastSettings) -> None:
    """Write every partner's forecasts and series confidence to a new Parquet table for later scoring."""
    outlooks = build_outlooks(materialize(_trimmed_series(store)), settings)
    outlooks.select(*SERIES_KEY, "meta.confidence", inline("forecast")).hint(
        "rebalance"
    ).write.parquet(path)


def score_forecasts(saved_forecasts: DataFrame, store: DataFrame) -> DataFrame:
    """Join saved forecasts to the available actuals, adding percentage errors and prediction interval coverage flags.

    Models are not refitted. The last month is excluded if it looks incomplete, and percentage errors are null
    unless the actual is positive.
    """
    actual = col("actual")

    def absolute_percentage_error(prediction_col: str) -> Column:
        return when(
            actual > 0,
            100 * F.abs(col(prediction_col).cast("double") - actual) / actual,
        )

    actuals = explode_series(_trimmed_series(store)).select(
        *SERIES_KEY, "month", "actual"
    )
    key_cols = [*SERIES_KEY, "horizon", "month"]
    return saved_forecasts.join(actuals, [*SERIES_KEY, "month"]).select(
        *key_cols,
        *(name for name in saved_forecasts.columns if name not in key_cols),
        actual,
        absolute_percentage_error("forecast").alias("ape"),
        absolute_percentage_error("naive").alias("baseline_ape"),
        *(
            actual.between(col(f"lower{band}"), col(f"upper{band}")).alias(
                f"in_band{band}"
            )
            for band in (80, 95)
        ),
    )


def _trimmed_series(store: DataFrame) -> DataFrame:
    return trim_partial_month(build_partner_series(conform_facts(store)))
