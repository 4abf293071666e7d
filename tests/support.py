"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import BATCH_SCHEMA, FACT_SCHEMA, LINE_SCHEMA, TABLE_SCHEMAS
from quayside.sources.tables import table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[kind]) for name, kind in map(str.split, schema.split(","))
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_table(
    folder: Path, name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(rows, TABLE_SCHEMAS[name]),
        table_path(str(folder), file_name or name),
    )


def fact(
    date="2024-01",
    flow="Import",
    hs2="84",
    code="BR",
    name="Brazil",
    province="ON",
    value=1,
) -> tuple:
    return date, flow, hs2, code, name, province, value


def facts(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, list(rows), FACT_SCHEMA)


def batches(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, list(rows), BATCH_SCHEMA)


def lines(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, list(rows), LINE_SCHEMA)


def month(index: int, first_year: int = 2019) -> str:
    return f"{first_year + index // 12}-{index % 12 + 1:02d}"


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_queries(
    spark: SparkSession, data_dir: str, *queries: Callable
) -> dict[str, pa.Table]:
    """The results of ready-made queries by name. They run side by side, as each alone leaves cores idle."""

    def run(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            query.__name__: result
            for query, result in zip(queries, pool.map(run, queries))
        }


def to_multiset(rows: DataFrame | pa.Table | list[tuple], *columns: str) -> Counter:
    """Rows as a multiset of tuples, so that comparisons ignore order but not repeats."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or rows.columns)).collect()
    elif isinstance(rows, pa.Table):
        rows = [row.values() for row in rows.to_pylist()]
    return Counter(map(tuple, rows))


def count_scanned_rows(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """How many rows the Parquet scans of a job deliver, by the name of the table that they read."""
    executions = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def last_execution() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            executions.executionsList().last().executionId()
            if executions.executionsCount()
            else -1
        )

    first, counts = last_execution() + 1, Counter()
    job()
    for execution in range(first, last_execution() + 1):
        values = executions.executionMetrics(execution).mkString("\n")
        for node in as_list(executions.planGraph(execution).allNodes()):
            if table := re.search(r"^FileScan .*/(\w+)\.parquet", node.desc()):
                (metric,) = (
                    m
                    for m in as_list(node.metrics())
                    if m.name() == "number of output rows"
                )
                rows = re.search(
                    rf"^{metric.accumulatorId()} -> ([\d,]+)", values, re.MULTILINE
                )
                counts[table[1]] += int(rows[1].replace(",", "")) if rows else 0
    return counts


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view on each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Equal names, types and rows in any order; floating-point columns may differ by rounding."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    exact = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact])
        for table in (actual, expected)
    )
    assert actual.select(exact).to_pylist() == expected.select(exact).to_pylist()
    for name in set(actual.column_names) - set(exact):
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-12
        )
