"""Export each dataset as a single ordered JSON or CSV file for dashboards to fetch.

Executors sort and serialize the rows into part files. The parts are then concatenated, and the
result is renamed over the existing file. This suits reports, whose size is bounded by the number of
months, partners, chapters and provinces. Outputs that grow with the data are written as Parquet instead.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.files import Entry, HadoopFileSystem

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_json(rows: DataFrame, path: str, single_record: bool = False) -> None:
    """Write rows as a compact UTF-8 JSON array, or a single row as a top-level object. Nulls are preserved."""
    files = HadoopFileSystem(rows.sparkSession)
    with _write_part_files(
        rows, files, "json", lineSep=",", ignoreNullFields=False
    ) as parts:
        json_parts = _strip_trailing_separator(parts)
        files.compose(
            path, json_parts if single_record else ["[", *json_parts, "]"], replace=True
        )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV. The header is always written, so an empty report still overwrites the previous one."""
    files = HadoopFileSystem(rows.sparkSession)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    with _write_part_files(rows, files, "csv", lineSep="\n", **CSV_DIALECT) as parts:
        files.compose(path, [header.getvalue(), *parts], replace=True)


def write_text(text_df: DataFrame, path: str) -> None:
    """Write the string in a single-row, single-column DataFrame verbatim."""
    files = HadoopFileSystem(text_df.sparkSession)
    with _write_part_files(text_df, files, "text", lineSep="\n") as parts:
        files.compose(path, _strip_trailing_separator(parts), replace=True)


def _strip_trailing_separator(parts: list[Entry]) -> list[Entry]:
    return parts[:-1] + [part._replace(size=part.size - 1) for part in parts[-1:]]


@contextmanager
def _write_part_files(
    rows: DataFrame, files: HadoopFileSystem, file_format: str, **options: object
) -> Iterator[list[Entry]]:
    """Write rows to a temporary directory and yield the non-empty part files in row order."""
    with files.scratch_folder() as temp_dir:
        writer = rows.write.format(file_format).options(
            compression="none", maxRecordsPerFile=0, **options
        )
        writer.save(f"{temp_dir}/parts")
        parts = (part for part in files.entries(f"{temp_dir}/parts") if part.size)
        yield sorted(parts, key=lambda part: int(part.name.split("-")[1]))


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a file written by `write_json`, failing on malformed input."""
    return spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a file written by `write_csv`, failing on malformed input."""
    reader = spark.read.schema(schema).options(
        header=True, multiLine=True, mode="FAILFAST", **CSV_DIALECT
    )
    return reader.csv(path, lineSep="\n")
