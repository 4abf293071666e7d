"""Read staged batch files in the current, simplified or legacy schema."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from quayside.operators.conform import conform_facts
from quayside.schemas import BATCH_COLUMNS, BATCH_SCHEMA
from quayside.sources.files import HadoopFileSystem, list_files, open_file
from quayside.sources.tables import empty_table


def read_batches(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read a small number of Parquet tables, conform each to the batch schema and union them."""
    return _union_scans(spark, (spark.read.parquet(path) for path in paths))


def read_batch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all Parquet files under a directory as batch rows. Return an empty DataFrame if it does not exist.

    To scale to many files, schemas are read on the executors and files with the same schema share one scan.
    """

    @arrow_udf("string")
    def schema_digest(paths: pa.Array) -> pa.Array:
        def hash_schema(path: str) -> str:
            with open_file(path) as file:
                return hashlib.sha256(
                    pq.read_schema(file).remove_metadata().serialize()
                ).hexdigest()

        return pa.array(map(hash_schema, paths.to_pylist()), pa.string())

    paths_by_schema = defaultdict(list)
    if HadoopFileSystem(spark).exists(folder):
        for path, digest in (
            list_files(spark, folder, r".*\.parquet")
            .select("path", schema_digest("path"))
            .collect()
        ):
            paths_by_schema[digest].append(path)
    return _union_scans(
        spark, (spark.read.parquet(*files) for files in paths_by_schema.values())
    )


def as_batch_rows(scan: DataFrame) -> DataFrame:
    """Conform a file scan to the batch schema, deriving missing ordering columns from the file name and row index."""
    order_columns = {
        "batch_name": col("_metadata.file_name"),
        "row_no": col("_metadata.row_index") + 1,
    }
    batch_df = scan.withColumns(
        {
            name: column
            for name, column in order_columns.items()
            if name not in scan.columns
        }
    )
    return conform_facts(batch_df).select(*BATCH_COLUMNS)


def _union_scans(spark: SparkSession, scans: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        map(as_batch_rows, scans),
        empty_table(spark, BATCH_SCHEMA),
    )
