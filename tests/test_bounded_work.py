"""Tests that per-task memory usage and task counts do not grow with the number of rows or files."""

from __future__ import annotations

import csv
import io
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from threading import Event

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    repeat,
)

from quayside.queries import ingest, streams
from quayside.session import session_setting
from quayside.sources import archives, unzip
from quayside.sources.delimited import pick_columns, iter_record_blocks
from quayside.streaming.feeds import follow_archives
from quayside.streaming.replay import delivery_number, replay_tables
from tests.support import to_multiset, write_table, make_zip

MEGABYTE = 1 << 20
HEADER = "Year,HS,Country,Province,Value\n"
LINE = "202401,1,BR,ON,5\n"


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Return accumulators counting all mapInArrow input batches and those larger than 2 MiB."""
    total_batches = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        total_batches.add(1)
        oversized_batches.add(int(batch.nbytes > 2 * MEGABYTE))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_batch, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return total_batches, oversized_batches


def collect_stage_metrics(spark, job: Callable[[], object]) -> list:
    """Run a job and return its stage metrics, using a separate status store because long sessions evict entries."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    as_list = jvm.scala.jdk.javaapi.CollectionConverters.asJava
    status_store = jvm.org.apache.spark.status.AppStatusStore.createLiveStore(
        context.getConf(), jvm.scala.Option.empty()
    )
    listener = status_store.listener().get()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
        jobs = as_list(status_store.jobsList(None))
        return [
            status_store.lastStageAttempt(stage_id)
            for job_data in jobs
            for stage_id in as_list(job_data.stageIds())
        ]
    finally:
        context.removeSparkListener(listener)
        status_store.close()


def make_detail_chunks(blocks: list[list[str]]) -> pa.RecordBatch:
    rows = [
        {"kind": unzip.DETAIL, "positions": [0, 1, 2, 3, 4], "lines": block}
        for block in blocks
    ]
    return pa.RecordBatch.from_pylist(rows)


def test_large_chunk_batch_is_parsed_incrementally():
    blocks = [[f"202401,1,BR,ON,{i}\n"] * 2000 for i in range(200)]
    parsed = list(archives._parse_chunks(iter([make_detail_chunks(blocks)])))
    assert max(batch.nbytes for batch in parsed) < 3 * MEGABYTE
    values = [
        chunk_lines.values.field("value_cad").to_pylist()
        for batch in parsed
        for chunk_lines in batch["lines"]
    ]
    assert values == [[str(i)] * 2000 for i in range(200)]


def test_archives_are_written_in_bounded_batches(spark, tmp_path, batch_sizes):
    # The payload is dummy data, not a valid ZIP file.
    columns = {
        "file_name": lit("Imp_2024.zip"),
        "zip_bytes": repeat(col("id") % 10, 200_000).cast("binary"),
    }
    archives.write_archives(
        spark.range(0, 40, 1, 1).withColumns(columns | {"archive_id": col("id")}),
        str(tmp_path),
    )
    total_batches, oversized_batches = batch_sizes
    assert total_batches.value > 1 and oversized_batches.value == 0
    assert [file.stat().st_size for file in tmp_path.iterdir()] == [200_000] * 40


def test_archive_table_is_reconciled_in_bounded_batches(spark, tmp_path, batch_sizes):
    zip_bytes = make_zip(
        {
            "ODPFN014_1.csv": HEADER + LINE * 10_000,
            "ODPFN022.csv": "Year,Value\n202401,50001",
        },
        0,
    )
    write_table(
        tmp_path,
        "trade_archives",
        [(archive_id, "Imp_2024.zip", None, zip_bytes) for archive_id in range(30)],
    )
    reconciliation_df = ingest.archive_reconciliation(spark, str(tmp_path))
    assert to_multiset(reconciliation_df, "detail_total", "gap_cad") == to_multiset(
        [(1_500_000, 30)]
    )
    total_batches, oversized_batches = batch_sizes
    assert total_batches.value > 2 and oversized_batches.value == 0


def test_replay_partitions_rows_into_deliveries_without_buffering(spark, tmp_path):
    df = spark.range(0, 300_000, 1, 1).withColumn("archive_year", 2022 + col("id") % 3)
    stages = collect_stage_metrics(
        spark, lambda: list(replay_tables(spark, {"lines": df}, str(tmp_path)))
    )
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]
    output_df = spark.read.parquet(f"{tmp_path}/lines/*")
    assert tuple(output_df.agg(count("*"), count_distinct("id")).first()) == (
        300_000,
        300_000,
    )
    assert (
        len(to_multiset(output_df.select("archive_year", input_file_name()).distinct()))
        == 3
    )


def test_alert_input_tables_are_replayed_without_buffering(spark, tmp_path):
    years = list(range(2019, 2026)) * 100
    write_table(
        tmp_path,
        "import_lines",
        [(year, year * 100 + 1, 1, "BR", "ON", None, 5) for year in years],
    )
    write_table(
        tmp_path,
        "export_lines",
        [(year, year * 100 + 1, 1, "BR", None, 5) for year in years],
    )
    write_table(
        tmp_path,
        "control_lines",
        [(year, "Import", year * 100 + 1, None, 5 + year % 2) for year in years],
    )
    alerts = []
    stages = collect_stage_metrics(
        spark,
        lambda: alerts.append(
            streams.stream_reconciliation_alerts(spark, str(tmp_path))
        ),
    )
    assert [
        stage.peakExecutionMemory()
        for stage in stages
        if stage.outputRecords() == len(years)
    ] == [0, 0, 0]
    assert to_multiset(alerts[0], "archive_year", "gap_cad") == to_multiset(
        [(year, 100) for year in range(2019, 2026, 2)]
    )


def test_alert_replay_does_not_buffer_when_concurrent_replay_finishes(
    spark, tmp_path, monkeypatch
):
    years = list(range(2019, 2026)) * 100
    write_table(
        tmp_path,
        "import_lines",
        [(year, year * 100 + 1, 1, "BR", "ON", None, 5) for year in years],
    )
    write_table(
        tmp_path,
        "export_lines",
        [(year, year * 100 + 1, 1, "BR", None, 5) for year in years],
    )
    write_table(
        tmp_path,
        "control_lines",
        [(year, "Export", year * 100 + 1, None, 5 + year % 2) for year in years],
    )
    first_replay_df = spark.range(3).toDF("archive_year")
    alerts = []
    first_replay_started = Event()
    alerts_started = Event()

    def synchronized_delivery_number(df, deliveries):
        if df is first_replay_df:
            first_replay_started.set()
            assert alerts_started.wait(120)
        else:
            alerts_started.set()
            first_replay.result(120)
        return delivery_number(df, deliveries)

    monkeypatch.setattr(
        "quayside.streaming.replay.delivery_number", synchronized_delivery_number
    )
    with ThreadPoolExecutor(1) as pool:
        first_replay = pool.submit(
            list,
            replay_tables(spark, {"lines": first_replay_df}, str(tmp_path / "inbox")),
        )
        assert first_replay_started.wait(120)
        stages = collect_stage_metrics(
            spark,
            lambda: alerts.append(
                streams.stream_reconciliation_alerts(spark, str(tmp_path))
            ),
        )
    assert [
        stage.peakExecutionMemory()
        for stage in stages
        if stage.outputRecords() == len(years)
    ] == [0, 0, 0]
    assert to_multiset(alerts[0], "archive_year", "gap_cad") == to_multiset(
        [(year, 100) for year in range(2019, 2026, 2)]
    )


def test_replay_respects_session_config_without_modifying_it(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    captured_confs = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: captured_confs.append(spark.conf.getAll) or original_write(*args),
    )
    with session_setting(spark, "spark.sql.parquet.compression.codec", "gzip"):
        conf_before = spark.conf.getAll
        views_before = spark.catalog.listTables()
        list(
            replay_tables(
                spark, {"lines": spark.range(3).toDF("archive_year")}, str(tmp_path)
            )
        )
    assert captured_confs == [conf_before]
    assert spark.catalog.listTables() == views_before
    assert len(list(tmp_path.glob("lines/delivery-*/*.gz.parquet"))) == 3


def test_small_members_are_parsed_in_one_call_regardless_of_trailing_characters(
    monkeypatch,
):
    texts = list(map("".join, product('",\n\ra', repeat=4)))
    calls = []
    blocks = [
        block.to_pylist()
        for text in texts
        for block in iter_record_blocks(io.StringIO(text, newline=""))
    ]
    monkeypatch.setattr(
        archives,
        "pick_columns",
        lambda *args: calls.append(args) or pick_columns(*args),
    )
    (parsed,) = archives._parse_chunks(iter([make_detail_chunks(blocks)]))
    records = (
        record for text in texts for record in csv.reader(io.StringIO(text, newline=""))
    )
    expected = [
        record + [None] * (6 - len(record))
        for record in records
        if len(record) > 1 or "".join(record).strip()
    ]
    assert [
        list(line.values()) for line in parsed["lines"].flatten().to_pylist()
    ] == expected
    assert len(calls) == 1


def test_streaming_small_archives_avoids_one_task_per_file(spark, warehouse, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    num_archives = 20 * max(8, spark.sparkContext.defaultParallelism)
    (landing_dir / "Exp_2024.zip").write_bytes(make_zip({"ODPFN017_1.csv": HEADER}))
    for archive_id in range(num_archives):
        (landing_dir / f"{archive_id}_Imp_2024.zip").write_bytes(
            make_zip({"ODPFN014_1.csv": HEADER + LINE})
        )
    stages = collect_stage_metrics(
        spark,
        lambda: follow_archives(str(landing_dir), warehouse, str(tmp_path / "job")),
    )
    assert max(stage.numTasks() for stage in stages) < num_archives / 4
    assert to_multiset(warehouse.staging.read(), "value_cad") == to_multiset(
        [(5 * num_archives,)]
    )
