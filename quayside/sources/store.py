"""The fact store, its staging area, and the output directories for published results."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from quayside.schemas import BATCH_SCHEMA, EXPORT, FACT_COLUMNS, FACT_SCHEMA, IMPORT
from quayside.sources.files import HadoopFileSystem
from quayside.sources.versioned import VersionedTable

# Trade flow abbreviations used in batch names, e.g. `2025_imp`.
FLOW_TOKENS = {IMPORT: "imp", EXPORT: "exp"}


def staged_batch_column() -> Column:
    """Build a row's staged batch name from its archive year and trade flow."""
    flow = when(col("trade_type") == IMPORT, FLOW_TOKENS[IMPORT]).otherwise(
        FLOW_TOKENS[EXPORT]
    )
    return concat_ws("_", col("archive_year").cast("string"), flow)


def staged_batch_names(years: Iterable[int]) -> list[str]:
    """Return the import and export batch names for each archive year."""
    return [f"{year}_{token}" for year in years for token in FLOW_TOKENS.values()]


def fact_store(spark: SparkSession, path: str) -> VersionedTable:
    """Return the fact store, partitioned by month. Each row records its source batch, position and archive year."""
    if _is_unversioned_parquet(spark, path):
        raise ValueError(
            f"{path} holds other files than a store's. Import them into a store at a new path."
        )
    return VersionedTable(spark, path, f"{BATCH_SCHEMA}, archive_year int", "date")


def staging_area(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of ingested facts pending merge, with one batch per archive year and trade flow."""
    return VersionedTable(
        spark, path, f"archive_year int, {FACT_SCHEMA}", staged_batch_column()
    )


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of archives that failed to load, with the failure reason in `status`."""
    schema = "archive_id bigint, feed string, archive_year int, status string, path string, zip_bytes binary"
    return VersionedTable(spark, path, schema, "archive_year")


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the facts at a path, or return None if the store does not exist.

    Plain Parquet in any of the accepted schemas is read as is, so reports and forecasts can run
    on files written by other tools.
    """
    if _is_unversioned_parquet(spark, path):
        return spark.read.parquet(path)
    store = fact_store(spark, path)
    return store.read().select(*FACT_COLUMNS) if store.exists() else None


def _is_unversioned_parquet(spark: SparkSession, path: str) -> bool:
    fs = HadoopFileSystem(spark)
    return any(fs.entries(path)) and not fs.exists(f"{path}/versions")


@dataclass(frozen=True)
class Warehouse:
    """The tables and output directories that persist between job runs."""

    store: VersionedTable
    staging: VersionedTable
    quarantine: VersionedTable
    audit_dir: str
    site_dir: str
    summary_dir: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Warehouse:
        """Return a warehouse with the default directory layout under `root`."""
        return cls(
            store=fact_store(spark, f"{root}/store"),
            staging=staging_area(spark, f"{root}/staging"),
            quarantine=quarantine_table(spark, f"{root}/quarantine"),
            audit_dir=f"{root}/audit",
            site_dir=f"{root}/site",
            summary_dir=f"{root}/summary",
        )

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def merge_receipt(self) -> str:
        """Path to the file that tracks the last merged version of each staged batch."""
        return f"{self.staging.path}/merged.json"

    def requeue(self, batches: Collection[str]) -> None:
        """Mark staged batches as pending for the next merge, even if they were already merged."""
        fs = HadoopFileSystem(self.spark)
        merged = fs.read_record(self.merge_receipt)
        if (
            remaining := {
                batch: version
                for batch, version in merged.items()
                if batch not in batches
            }
        ) != merged:
            fs.write_record(self.merge_receipt, remaining)

    def facts(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read the stored facts (empty before the first load). If `years` is given, list only those years' files."""
        prefixes = ("",) if years is None else tuple(f"{year}-" for year in years)
        months = [
            month for month in self.store.versions() if month.startswith(prefixes)
        ]
        return self.store.read(months).select(*FACT_COLUMNS)
