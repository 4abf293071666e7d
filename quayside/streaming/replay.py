"""Replay stored tables to a streaming job as successive batches, for backfills or dry runs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from quayside.session import run_concurrently, with_setting, work_folder
from quayside.sources.archives import write_archives
from quayside.sources.files import HadoopFileSystem

DEFAULT_NUM_BATCHES = 3


def delivery_number(df: DataFrame, num_batches: int) -> Column:
    """Return each row's batch index, bucketed by quantiles of `landed_at` if present, else of `archive_year`."""
    order_col = (
        unix_micros("landed_at") if "landed_at" in df.columns else col("archive_year")
    )
    (quantiles,) = df.agg(
        percentile_approx(
            order_col, [(i + 1) / num_batches for i in range(num_batches)]
        )
    ).first()
    return sum(
        ((order_col > quantile).cast("int") for quantile in (quantiles or [])[:-1]),
        lit(0),
    )


def replay_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    landing_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Iterator[int]:
    """Write each table to `landing_dir/<table>` in batches, yielding after each batch so that the job can run."""
    fs = HadoopFileSystem(spark)
    staging_dir = work_folder(spark, "outbox")

    def stage_table(name: str) -> None:
        batched_df = tables[name].withColumn(
            "delivery", delivery_number(tables[name], num_batches)
        )
        # To avoid a per-task sort, the writer limit must exceed the partition count: one per batch, plus one for nulls.
        output_df = with_setting(
            batched_df, "spark.sql.maxConcurrentOutputFileWriters", num_batches + 2
        )
        output_df.write.partitionBy("delivery").parquet(f"{staging_dir}/{name}")
        fs.make_folder(f"{landing_dir}/{name}")

    run_concurrently(spark, *(partial(stage_table, name) for name in tables))
    for batch_index in range(num_batches):
        for name in tables:
            if fs.exists(staged_path := f"{staging_dir}/{name}/delivery={batch_index}"):
                fs.move(staged_path, f"{landing_dir}/{name}/delivery-{batch_index}")
        yield batch_index


def replay_archives(
    archives_df: DataFrame, landing_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[int]:
    """Write archives to `landing_dir` as ZIP files, yielding after each batch like `replay_tables`."""
    batch_col = delivery_number(archives_df, num_batches)
    for batch_index in range(num_batches):
        write_archives(archives_df.filter(batch_col == batch_index), landing_dir)
        yield batch_index
