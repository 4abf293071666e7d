"""Report on superseded data in a warehouse and on storage growth per commit.

These jobs are read-only. Deleting old versions is left to the warehouse's retention policy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from quayside.sources.files import HadoopFileSystem
from quayside.sources.tables import empty_table
from quayside.sources.versioned import Commit, VersionedTable

GROWTH_SCHEMA = (
    "commit_no bigint, partitions_written bigint, rows_written bigint, rows_superseded bigint, rows_current bigint, "
    "rows_on_disk bigint, bytes_written bigint, bytes_superseded bigint, bytes_current bigint, bytes_on_disk bigint"
)
# This subfolder identifies a streaming checkpoint, which Spark cleans up itself.
STREAM_CHECKPOINT_MARKER = "offsets"


def find_superseded_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the superseded folders of every versioned table and forecast output under `folder`.

    This covers the store, staging area and quarantine, as well as streaming aggregates, rollups, digests and ledgers.
    """
    fs = HadoopFileSystem(spark)
    is_folder_by_name = {entry.name: entry.is_folder for entry in fs.entries(folder)}
    subfolders = sorted(
        name for name, is_folder in is_folder_by_name.items() if is_folder
    )
    if "versions" in subfolders and set(subfolders) <= {"versions", "commits"}:
        superseded_paths = VersionedTable(spark, folder, schema="").superseded_folders()
        yield from (
            path
            for path in superseded_paths
            if path.startswith(f"{folder}/versions/version=")
        )
    elif folder.endswith("/forecasts") and "current.json" in is_folder_by_name:
        current_folder = fs.read_record(f"{folder}/current.json")["folder"]
        yield from (f"{folder}/{name}" for name in subfolders if name != current_folder)
    elif STREAM_CHECKPOINT_MARKER not in subfolders:
        for name in subfolders:
            yield from find_superseded_folders(spark, f"{folder}/{name}")


def growth(table: VersionedTable) -> DataFrame:
    """Return the rows and bytes written and superseded by each commit that changed the table, with running totals.

    The `current` columns measure the data visible to readers after the commit, and `on_disk` all data written so far.
    Only Parquet footers are read. Folders that have since been deleted count as empty.
    """
    spark, changes = table.spark, []
    for previous_commit, commit in pairwise([Commit(), *table.commits()]):
        before, after = set(previous_commit.partitions.values()), set(
            commit.partitions.values()
        )
        changes += [
            {"commit_no": commit.number, "folder": name, "is_new": name in after}
            for name in before ^ after
        ]
    if not changes:
        return empty_table(spark, GROWTH_SCHEMA)

    versions_df = spark.read.schema(table.schema).parquet(
        f"{table.path}/versions", recursiveFileLookup=True
    )
    file_stats_df = versions_df.groupBy(
        "_metadata.file_path", col("_metadata.file_size").alias("bytes")
    ).count()
    encoded_folder = replace(
        regexp_extract("file_path", "([^/]+/[^/]+)/[^/]+$", 1), lit("+"), lit("%2B")
    )
    sizes_df = file_stats_df.select(
        url_decode(encoded_folder).alias("folder"), col("count").alias("rows"), "bytes"
    )
    change_sizes_df = (
        spark.createDataFrame(pa.Table.from_pylist(changes))
        .join(sizes_df, "folder", "left")
        .fillna(0)
    )

    is_new = col("is_new")
    cumulative_window = Window.orderBy("commit_no")
    agg_exprs = [
        count_distinct(when(is_new, col("folder"))).alias("partitions_written")
    ]
    for unit in ("rows", "bytes"):
        written, superseded = (
            F.sum(when(condition, col(unit)).otherwise(0))
            for condition in (is_new, ~is_new)
        )
        agg_exprs += [
            written.alias(f"{unit}_written"),
            superseded.alias(f"{unit}_superseded"),
            F.sum(written - superseded)
            .over(cumulative_window)
            .alias(f"{unit}_current"),
            F.sum(written).over(cumulative_window).alias(f"{unit}_on_disk"),
        ]
    return change_sizes_df.groupBy("commit_no").agg(*agg_exprs)
