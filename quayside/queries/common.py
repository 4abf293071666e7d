"""Shared helpers for the built-in queries: input readers, planning settings and scratch storage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.conform import conform_facts
from quayside.plans.merge import import_store
from quayside.session import work_folder
from quayside.settings import Settings
from quayside.sources.store import Warehouse, read_store
from quayside.sources.tables import read_table, table_path

# Load-planning queries use a fixed as-of date so that their results do not depend on when they run.
PLANNING_SETTINGS = Settings(now=datetime(2026, 11, 15, tzinfo=timezone.utc))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_facts")


def read_store_if_exists(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read `trade_facts` with its stored schema, or return None if it is missing, for jobs that handle that case."""
    return read_store(spark, table_path(data_dir, "trade_facts"))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending staged rows, replacing null values with 0."""
    return conform_facts(read_table(spark, data_dir, "staged_facts"))


def hs_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hs_names")


def province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "province_names")


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared working directory."""
    return Warehouse.at(spark, work_folder(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and seed its store with a writable copy of `trade_facts`, if that table exists."""
    warehouse = empty_warehouse(spark)
    if (store_df := read_store_if_exists(spark, data_dir)) is not None:
        import_store(warehouse.store, store_df)
    return warehouse


def write_and_read_back(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and return the data read back from it."""
    path = work_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
