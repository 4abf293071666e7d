"""Report job: publish the dashboard datasets from the store as JSON and CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from quayside.functions.money import sum_dollars
from quayside.operators import reports
from quayside.operators.common import filter_trade_flows, trailing_window
from quayside.operators.products import top_products
from quayside.schemas import FACT_COLUMNS
from quayside.session import run_concurrently, materialize
from quayside.settings import Settings
from quayside.sources.exports import read_csv, read_json, write_csv, write_json
from quayside.sources.files import HadoopFileSystem
from quayside.sources.names import LabelLookups
from quayside.sources.tables import empty_table
from quayside.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

READERS = {"json": read_json, "csv": read_csv}
METRICS_SCHEMA = "dataset string, file_format string, row_count bigint, imports bigint, exports bigint"


def dataset_path(site_dir: str, name: str, file_format: str) -> str:
    """Return the output path of a dataset in the given format (`json` or `csv`)."""
    return f"{site_dir}/{file_format}/{name}.{file_format}"


def publish_dataset(
    report: DataFrame, site_dir: str, name: str, single_record: bool = False
) -> StructType:
    """Write a report as JSON and CSV, sorted by `date` and `position` if present, and return the published schema."""
    sort_columns = [
        column for column in ("date", "position") if column in report.columns
    ]
    output_df = materialize(
        (report.orderBy(sort_columns) if sort_columns else report).drop("position")
    )
    run_concurrently(
        report.sparkSession,
        partial(
            write_json, output_df, dataset_path(site_dir, name, "json"), single_record
        ),
        partial(write_csv, output_df, dataset_path(site_dir, name, "csv")),
    )
    return output_df.schema


def read_dataset(
    spark: SparkSession, site_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a dataset's JSON file, or return an empty DataFrame if it has not been published."""
    path = dataset_path(site_dir, name, "json")
    return (
        read_json(spark, path, schema)
        if HadoopFileSystem(spark).exists(path)
        else empty_table(spark, schema)
    )


def publish_reports(
    store_df: DataFrame | None, lookups: LabelLookups, site_dir: str, settings: Settings
) -> dict[str, StructType]:
    """Publish all ten datasets and return their schemas. Nothing is published if the store is missing.

    The store is scanned once to build two monthly rollups, and every dataset is derived from one of them.
    """
    if store_df is None:
        log.warning("There is no store, so no reports are published")
        return {}
    return publish_rollups(
        *reports.partner_and_product_rollups(reports.prepare_report_facts(store_df)),
        lookups,
        site_dir,
        settings,
    )


def publish_rollups(
    partners_df: DataFrame,
    products_df: DataFrame,
    lookups: LabelLookups,
    site_dir: str,
    settings: Settings,
) -> dict[str, StructType]:
    """Publish the `publish_reports` datasets from precomputed partner and province/product `reports.rollup` results."""
    top_n = settings.top_n
    months = settings.snapshot_months
    builders = {
        "monthly": partial(reports.monthly, partners_df),
        "countries": partial(reports.countries, partners_df),
        "countries_monthly": partial(reports.countries_monthly, partners_df, top_n),
        "commodities": partial(reports.commodities, products_df, lookups.hs),
        "commodities_monthly": partial(
            reports.commodities_monthly, products_df, lookups.hs, top_n
        ),
        "provinces": partial(reports.provinces, products_df, lookups.provinces, months),
        "provinces_commodities": partial(
            reports.provinces_commodities, products_df, lookups.hs, months
        ),
        "provinces_monthly": partial(
            reports.provinces_monthly, products_df, lookups.provinces
        ),
        "provinces_commodities_monthly": partial(
            reports.provinces_commodities_monthly, products_df, lookups.hs
        ),
        "metadata": partial(
            reports.metadata, products_df, settings.now, settings.data_source
        ),
    }

    def publish(name: str) -> StructType:
        return publish_dataset(
            builders[name](), site_dir, name, single_record=name == "metadata"
        )

    return dict(
        zip(
            builders,
            run_concurrently(
                partners_df.sparkSession, *(partial(publish, name) for name in builders)
            ),
        )
    )


def publish_snapshots(
    store_df: DataFrame | None, lookups: LabelLookups, site_dir: str, settings: Settings
) -> None:
    """Publish only the two province snapshot datasets for the latest months, without scanning older partitions."""
    if store_df is None:
        log.warning("There is no store, so no snapshots are published")
        return
    months = settings.snapshot_months
    recent_df = materialize(
        reports.rollup(
            trailing_window(
                filter_trade_flows(reports.prepare_report_facts(store_df)), months
            ),
            "province",
            "hs2",
        )
    )
    datasets = {
        "provinces": reports.provinces(recent_df, lookups.provinces, months),
        "provinces_commodities": reports.provinces_commodities(
            recent_df, lookups.hs, months
        ),
    }
    run_concurrently(
        store_df.sparkSession,
        *(
            partial(publish_dataset, datasets[name], site_dir, name)
            for name in datasets
        ),
    )


def publish_product_reports(
    store_df: DataFrame, detail_df: DataFrame, hs_names_df: DataFrame, site_dir: str
) -> dict[str, StructType]:
    """Publish `hs2_summary` from the store and `products_top100` from detail lines, and return their schemas."""
    datasets = {
        "hs2_summary": reports.chapters(
            reports.prepare_report_facts(store_df), hs_names_df
        ),
        "products_top100": top_products(detail_df, hs_names_df),
    }
    jobs = (
        partial(publish_dataset, report, site_dir, name)
        for name, report in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(store_df.sparkSession, *jobs)))


def read_published_products(
    spark: SparkSession, site_dir: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Read each product report's JSON and CSV files and add row numbers.

    The numbering relies on each file being small enough for a single task to read it in order.
    """

    def read_with_position(name: str, file_format: str) -> DataFrame:
        df = READERS[file_format](
            spark, dataset_path(site_dir, name, file_format), schemas[name]
        )
        code_column, label_column, *amount_columns = df.columns
        return df.select(
            lit(name).alias("dataset"),
            lit(file_format).alias("file_format"),
            (monotonically_increasing_id() + 1).cast("int").alias("position"),
            col(code_column).alias("code"),
            coalesce(label_column, lit("")).alias("name"),
            *amount_columns,
        )

    return reduce(
        DataFrame.union,
        (
            read_with_position(name, file_format)
            for name in schemas
            for file_format in READERS
        ),
    )


def compute_published_metrics(
    spark: SparkSession, site_dir: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Read back each published file and compute its row count and import and export totals."""

    def compute_file_metrics(name: str, file_format: str) -> DataFrame:
        df = READERS[file_format](
            spark, dataset_path(site_dir, name, file_format), schemas[name]
        )
        label_exprs = lit(name).alias("dataset"), lit(file_format).alias("file_format")
        sum_exprs = (
            sum_dollars(flow).alias(flow)
            for flow in reports.AMOUNT_COLUMNS
            if flow in schemas[name].names
        )
        return df.agg(*label_exprs, count("*").alias("row_count"), *sum_exprs)

    metrics_dfs = (
        compute_file_metrics(name, file_format)
        for name in schemas
        for file_format in READERS
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        metrics_dfs,
        empty_table(spark, METRICS_SCHEMA),
    )


@dataclass(frozen=True)
class MonthlyRollup:
    """A materialized `reports.rollup` used to refresh reports without a full scan of the store."""

    store: VersionedTable
    path: str
    dimensions: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Return the rollup of the current store, recomputing stale months without persisting them."""
        return self._up_to_date(self.store.versions())

    def refresh(self) -> DataFrame:
        """Recompute and persist the months that changed since the last refresh, and return the full rollup.

        The aggregated versions are recorded last, so a failure before that only makes the next run repeat the work.
        """
        fs = HadoopFileSystem(self.store.spark)
        current_versions = self.store.versions()
        if fs.read_record(self._receipt()) != current_versions:
            self._table().replace(self._up_to_date(current_versions))
            fs.write_record(self._receipt(), current_versions)
        return self._up_to_date(current_versions)

    def _receipt(self) -> str:
        return f"{self.path}/summed.json"

    def _table(self) -> VersionedTable:
        key_schema = ", ".join(
            f"{name} string" for name in ("date", "trade_type", *self.dimensions)
        )
        return VersionedTable(
            self.store.spark,
            self.path,
            f"{key_schema}, value_cad bigint, fact_rows bigint",
        )

    def _up_to_date(self, versions: Mapping[str, str]) -> DataFrame:
        aggregated_versions = HadoopFileSystem(self.store.spark).read_record(
            self._receipt()
        )
        unchanged_months = {
            month for month, _ in versions.items() & aggregated_versions.items()
        }
        unchanged_df = (
            self._table()
            .read()
            .filter(self.store.partition_of_row().isin(unchanged_months))
        )
        return unchanged_df.unionByName(
            self._sums(self.store.read(versions.keys() - unchanged_months))
        )

    def _sums(self, facts_df: DataFrame) -> DataFrame:
        return reports.rollup(
            reports.prepare_report_facts(facts_df.select(*FACT_COLUMNS)),
            *self.dimensions,
        )
