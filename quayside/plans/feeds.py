"""Feed sources for the extract job: Parquet tables and ZIP archives.

Each is read once and aggregated by chapter. The extraction plan, batches and reconciliation all reuse that result.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quayside.operators.ingest import (
    chapter_start_code,
    has_valid_code,
    line_trade_type,
    aggregate_lines_by_chapter,
)
from quayside.schemas import DOMESTIC_EXPORTS, FEEDS, TABLE_SCHEMAS
from quayside.session import materialize, limit_batch_size
from quayside.sources import archives
from quayside.sources.files import HadoopFileSystem
from quayside.sources.store import Warehouse
from quayside.sources.tables import empty_table, read_table, union_feeds, table_path
from quayside.sources.unzip import ACCEPTED, CONTROL, COUNTRY, DETAIL, VERDICT

# Without these tables, exports are not split, months are not reconciled and partners have no names. No data is lost.
OPTIONAL_TABLES = (DOMESTIC_EXPORTS.table, "control_lines", "country_lines")

# A digest holds four record types. Detail and control rows use the line columns, country rows use
# `archive_id`, `line_no` and `line`, and verdict rows use `archive_id`, `path`, `status`, `zip_bytes` and `is_torn`.
DIGEST_SCHEMA = (
    "kind string, feed string, archive_year int, archive_id bigint, path string, line_no bigint, line string, "
    "ym int, hs_raw bigint, country_code string, province string, status string, zip_bytes binary, "
    "is_torn boolean, value_cad bigint"
)
DIGEST_KEY = [column.split()[0] for column in DIGEST_SCHEMA.split(", ")[:-1]]


@dataclass(frozen=True)
class Feeds:
    """The DataFrames read from a feed source. `releases` has an (archive_year, feed) row for each delivered feed."""

    lines: DataFrame
    controls: DataFrame
    country_lines: DataFrame
    releases: DataFrame

    def of_years(self, years: Collection[int] | None) -> Feeds:
        if years is None:
            return self
        year_filter = col("archive_year").isin(list(years))
        return Feeds(*(df.filter(year_filter) for df in vars(self).values()))


# Reads the feeds for the given archive years, or for all years if None.
FeedSource = Callable[[Warehouse, Collection[int] | None], Feeds]


def read_parquet_feeds(
    spark: SparkSession, data_dir: str, years: Collection[int] | None = None
) -> Feeds:
    """Read the feeds from the Parquet tables in `data_dir`, optionally filtered by archive year."""
    fs = HadoopFileSystem(spark)

    def load_table(name: str) -> DataFrame:
        is_missing = name in OPTIONAL_TABLES and not fs.exists(
            table_path(data_dir, name)
        )
        df = (
            empty_table(spark, TABLE_SCHEMAS[name])
            if is_missing
            else read_table(spark, data_dir, name)
        )
        return df if years is None else df.filter(col("archive_year").isin(list(years)))

    lines = materialize(
        aggregate_lines_by_chapter(
            union_feeds({feed: load_table(feed.table) for feed in FEEDS})
        )
    )
    return Feeds(
        lines,
        load_table("control_lines"),
        load_table("country_lines"),
        lines.select("archive_year", "feed"),
    )


def parquet_feed_source(data_dir: str) -> FeedSource:
    """Return a feed source that reads the Parquet tables in `data_dir`."""
    return lambda warehouse, years: read_parquet_feeds(warehouse.spark, data_dir, years)


def zip_feed_source(archive_dir: str) -> FeedSource:
    """Return a feed source that reads the ZIP archives in `archive_dir` and quarantines the unusable ones."""

    def read_zip_feeds(warehouse: Warehouse, years: Collection[int] | None) -> Feeds:
        digest = digest_archives(
            archives.read_archives(warehouse.spark, archive_dir, years)
        )
        archives.quarantine_archives(digest, warehouse.quarantine)
        return feeds_from_digest(digest)

    return read_zip_feeds


def digest_archives(zipped: DataFrame) -> DataFrame:
    """Scan the archives once and materialize a digest of the records to ingest, with lines aggregated by chapter.

    Digests are mergeable: `merge_digests` of two is equivalent to the digest of both sets of archives.
    """
    kind = col("kind")
    is_line = kind.isin(DETAIL, CONTROL)
    is_valid = ~is_line | (
        col("ym").isNotNull() & ((kind == CONTROL) | has_valid_code())
    )
    records = (
        archives.records(archives.unpack(zipped))
        .filter(is_valid)
        .select("*", "verdict.*")
    )
    keyed = records.withColumns(
        {"line_no": when(~is_line, col("row_no")), "hs_raw": chapter_start_code()}
    )
    with limit_batch_size(zipped.sparkSession):
        aggregated = materialize(_sum_values(keyed))
    return archives.drop_corrupt_archive_lines(aggregated, "is_torn")


def merge_digests(rows: DataFrame) -> DataFrame:
    """Merge a union of digests into one, aggregating detail and control lines across archives."""
    is_line = col("kind").isin(DETAIL, CONTROL)
    return _sum_values(
        rows.withColumns(
            {name: when(~is_line, col(name)) for name in ("archive_id", "path")}
        )
    )


def _sum_values(rows: DataFrame) -> DataFrame:
    return rows.groupBy(DIGEST_KEY).agg(F.sum("value_cad").alias("value_cad"))


def feeds_from_digest(digest: DataFrame) -> Feeds:
    """Split a digest into `Feeds`. An accepted archive counts as delivered even if it has no valid lines."""
    kind = col("kind")
    return Feeds(
        lines=digest.filter(kind == DETAIL),
        controls=digest.filter(kind == CONTROL).select("*", line_trade_type()),
        country_lines=digest.filter(kind == COUNTRY),
        releases=digest.filter((kind == VERDICT) & (col("status") == ACCEPTED)).select(
            "archive_year", "feed"
        ),
    )
