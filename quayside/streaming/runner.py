"""Read landing files as a stream and pass each micro-batch to a handler."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.schemas import TABLE_SCHEMAS, Feed
from quayside.session import session_setting
from quayside.sources.files import HadoopFileSystem
from quayside.sources.tables import LANDING_OPTIONS, union_feeds

log = logging.getLogger(__name__)

STATE_PARTITIONS = 4

# A `foreachBatch` callback that takes a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], object]


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream the Parquet files anywhere under `landing_dir/name`, using the table's declared schema."""
    table_dir = f"{landing_dir}/{name}"
    HadoopFileSystem(spark).make_folder(table_dir)
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**LANDING_OPTIONS)
        .parquet(table_dir)
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Union the detail lines of the given feeds into a single stream."""
    return union_feeds(
        {feed: stream_table(spark, landing_dir, feed.table) for feed in feeds}
    )


def run_available_now(
    stream_df: DataFrame, job_dir: str, process_batch: BatchHandler
) -> None:
    """Process all data that arrived since the job's last checkpoint, then stop.

    After a failure Spark retries the last micro-batch with the same batch ID, so `process_batch` must be
    idempotent. A job's tables and checkpoint must stay in sync: never reset one without the other.
    """
    _await_query(
        _build_stream_writer(stream_df, job_dir, process_batch).start(), job_dir
    )


def run_aggregate_available_now(
    agg_df: DataFrame, job_dir: str, process_batch: BatchHandler
) -> None:
    """Like `run_available_now`, but pass the complete result of a small aggregation to `process_batch` each time.

    Spark keeps one state store per shuffle partition, fixed when the query first starts. The overhead of a
    cluster's thousands of partitions would far outweigh the few rows of state, so the query starts with fewer.
    """
    with session_setting(
        agg_df.sparkSession, "spark.sql.shuffle.partitions", STATE_PARTITIONS
    ):
        query = (
            _build_stream_writer(agg_df, job_dir, process_batch)
            .outputMode("complete")
            .start()
        )
    _await_query(query, job_dir)


def _await_query(query: StreamingQuery, job_dir: str) -> None:
    query.awaitTermination()
    for progress in query.recentProgress:
        log.info(
            "%s read %d row(s) in delivery %d",
            job_dir,
            progress.numInputRows,
            progress.batchId,
        )


def _build_stream_writer(
    stream_df: DataFrame, job_dir: str, process_batch: BatchHandler
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", f"{job_dir}/progress")
    return writer.foreachBatch(process_batch).trigger(availableNow=True)
