"""Input table readers. Each table is one Parquet file or directory, read with its declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quayside.schemas import FEEDS, TABLE_SCHEMAS, Feed

# By default a file stream silently skips files that are a week older than the newest it has seen.
LANDING_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` using its schema in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan that uses it."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def union_feeds(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union static or streaming feed tables into one DataFrame with `LINE_SCHEMA`.

    `feed` is a literal in each branch of the union, so predicates on it are constant-folded and filters
    are still pushed down to each scan.
    """
    branches = (
        table.select(
            lit(feed.name).alias("feed"),
            "archive_year",
            "ym",
            col(feed.code_column).alias("hs_raw"),
            "country_code",
            (
                "province"
                if feed.has_province
                else lit(None).cast("string").alias("province")
            ),
            "value_cad",
        )
        for feed, table in tables.items()
    )
    return reduce(DataFrame.unionByName, branches)


def read_lines(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read and union the detail lines of the extracted feeds."""
    return union_feeds(
        {feed: read_table(spark, data_dir, feed.table) for feed in feeds}
    )
