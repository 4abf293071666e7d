"""Parquet tables with atomic multi-partition overwrites.

Spark's built-in partition overwrite swaps directories one at a time, so a job that fails midway leaves
the table partially updated. Here each write goes to a new directory and becomes visible only once a
small commit file references it:

    <table>/versions/version=<id>/date=2025-01/*.parquet
    <table>/commits/0000000007.json     {"partitions": {"2025-01": "version=<id>/date=2025-01"}, "delivery": 3}

Files are immutable, so a previously read DataFrame stays valid until old versions are cleaned up. A table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from quayside.schemas import PARTITION_VALUES
from quayside.session import session_setting, with_setting
from quayside.sources.files import HadoopFileSystem
from quayside.sources.tables import empty_table

# Spark's directory name for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class Commit:
    """A table snapshot: each partition's directory and the last committed micro-batch ID (`delivery`)."""

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    delivery: int = -1


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A table at `path`, partitioned by one of its columns or by an expression.

    Filters on a partition column use partition pruning. `own_versions` tracks the versions written by this instance.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column | str | None = None
    own_versions: set[str] = field(default_factory=set)
    rebalance: bool = True

    def without_rebalance(self) -> VersionedTable:
        """Return a copy that writes without a shuffle. Use when each task holds rows for only a few partitions."""
        return replace(self, rebalance=False)

    def exists(self) -> bool:
        return self._head().number > 0

    def versions(self) -> dict[str, str]:
        """Map each partition to a version ID that changes whenever the partition is overwritten."""
        return self._head().partitions

    def commits(self) -> list[Commit]:
        """Return the commit history, oldest first."""
        fs = HadoopFileSystem(self.spark)
        return [
            Commit(**fs.read_record(entry.path))
            for entry in sorted(fs.entries(f"{self.path}/commits"))
        ]

    def includes(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed and must be skipped on replay."""
        return batch_id <= self._head().delivery

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions. A missing table reads as empty.

        The partition column's metadata lists its values, so operators can get them without a scan.
        """
        active = {
            part: path
            for part, path in self.versions().items()
            if partitions is None or part in partitions
        }
        df = self._scan(sorted(active.values()))
        metadata = {PARTITION_VALUES: sorted(active.keys() - {NULL_PARTITION})}
        return (
            df.withMetadata(self.partition, metadata)
            if isinstance(self.partition, str)
            else df
        )

    def read_all_files(self) -> DataFrame:
        """Read all of the table's data files, including those not referenced by the latest commit."""
        return self._scan(self._all_folders())

    def typed(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table schema, filling missing columns with null."""
        return df.to(StructType.fromDDL(self.schema))

    def partition_of_row(self) -> Column:
        partition_col = (
            col(self.partition) if isinstance(self.partition, str) else self.partition
        )
        partition_value = (
            lit("all") if partition_col is None else partition_col.cast("string")
        )
        return when(partition_value != "", partition_value).otherwise(NULL_PARTITION)

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {
            part for (part,) in df.select(self.partition_of_row()).distinct().collect()
        }

    def repeated_partitions(
        self, df: DataFrame, partitions: Collection[str]
    ) -> set[str]:
        """Return the given partitions whose stored rows exactly match their rows in `df`, including duplicates.

        Incoming rows count +1 and stored rows -1 in one grouped sum, which handles any number of duplicates.
        This shuffles both sides, so partitions with mismatched checksums are ruled out first.
        """
        df, existing_parts = self.typed(df), self.versions().keys() & set(partitions)

        def union_with_signs(parts: set[str]) -> DataFrame:
            new_df = df.filter(self.partition_of_row().isin(parts))
            return new_df.withColumn("surplus", lit(1)).union(
                self.read(parts).withColumn("surplus", lit(-1))
            )

        checksum = F.sum(col("surplus") * F.hash(*df.columns).cast("bigint"))
        checksum_diffs = (
            union_with_signs(existing_parts)
            .groupBy(self.partition_of_row())
            .agg(checksum)
            .collect()
        )
        candidates = existing_parts - {part for part, diff in checksum_diffs if diff}
        count_diff_df = (
            union_with_signs(candidates)
            .groupBy(df.columns)
            .agg(F.sum("surplus").alias("surplus"))
        )
        return candidates - self.partitions_of(
            count_diff_df.filter(col("surplus") != 0)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically overwrite the table or the given partitions with `df`, emptying any that have no rows in it."""
        head = self._head()
        written = self._write(df)
        if partitions is None:
            partitions = {*head.partitions, *written}
        if unexpected_parts := written.keys() - set(partitions):
            raise ValueError(
                f"Rows fall outside the partitions to replace: {sorted(unexpected_parts)}"
            )
        unchanged = {
            part: path
            for part, path in head.partitions.items()
            if part not in partitions
        }
        commit = Commit(
            head.number + 1,
            unchanged | written,
            head.delivery if batch_id is None else batch_id,
        )
        commit_json = json.dumps(asdict(commit))
        HadoopFileSystem(self.spark).compose(
            f"{self.path}/commits/{commit.number:010d}.json", [commit_json]
        )

    def fold(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[str]:
        """Merge new rows into their partitions, at most once per `batch_id`, and return the affected partitions.

        `df` is evaluated twice, so it should be aggregated and materialized first.
        """
        df = self.typed(df)
        affected_parts = self.partitions_of(df)
        if affected_parts and (batch_id is None or not self.includes(batch_id)):
            self.replace(
                merge_fn(self.read(affected_parts).union(df)), affected_parts, batch_id
            )
        return sorted(affected_parts)

    def superseded_folders(self) -> list[str]:
        """List superseded or uncommitted directories. They are safe to delete while no job is using the table."""
        return [self._located(path) for path in self._superseded()]

    def drop_own_superseded(self) -> None:
        """Delete the `superseded_folders` written by this instance. Safe to interrupt."""
        fs = HadoopFileSystem(self.spark)
        for path in self._superseded():
            if path.partition("/")[0] in self.own_versions:
                fs.remove(self._located(path))

    def _superseded(self) -> list[str]:
        return sorted(set(self._all_folders()) - set(self.versions().values()))

    def _located(self, relative_path: str) -> str:
        return f"{self.path}/versions/{relative_path}"

    def _scan(self, partition_dirs: list[str]) -> DataFrame:
        if not partition_dirs:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._located("")
        )
        return self.typed(reader.parquet(*map(self._located, partition_dirs)))

    def _folders_of(self, version: str) -> list[str]:
        return [
            f"{version}/{entry.name}"
            for entry in HadoopFileSystem(self.spark).entries(self._located(version))
        ]

    def _all_folders(self) -> list[str]:
        versions = HadoopFileSystem(self.spark).entries(self._located(""))
        return [path for version in versions for path in self._folders_of(version.name)]

    def _head(self) -> Commit:
        fs = HadoopFileSystem(self.spark)
        latest = max(fs.entries(f"{self.path}/commits"), default=None)
        return Commit(**json.loads(fs.read_text(latest.path))) if latest else Commit()

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write a new version. With `rebalance`, each partition's file count scales with its size."""
        version = f"version=v{uuid.uuid4().hex}"
        df = self.typed(df)
        partition_col = self.partition if isinstance(self.partition, str) else "part"
        if partition_col not in df.columns:
            df = df.withColumn(partition_col, self.partition_of_row())
        if self.rebalance:
            df = df.hint("rebalance", partition_col)
        else:
            df = with_setting(
                df, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
            )
        self.own_versions.add(version)
        # File creation has a fixed overhead, so avoid coalescing all small partitions into one task.
        with session_setting(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "16k",
        ):
            df.write.partitionBy(partition_col).parquet(self._located(version))
        return {
            unquote(path.rpartition("=")[2]): path for path in self._folders_of(version)
        }
