"""Read the publisher's yearly ZIP archives as DataFrames.

A ZIP must be decompressed by a single task, so that task only splits the text into blocks of records. The blocks are
repartitioned and parsed in parallel, and Spark casts the fields. Files are assigned to decompression tasks by size.
Each archive is a row with `archive_id`, `file_name`, and either a `path` to a file of any size or inline `zip_bytes`.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Collection, Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.schemas import FEEDS, Feed
from quayside.session import BATCH_BYTES, materialize
from quayside.sources.delimited import pick_columns
from quayside.sources.files import list_files, open_file, write_files
from quayside.sources.headers import CSV_FIELDS
from quayside.sources.tables import LANDING_OPTIONS
from quayside.sources.unzip import (
    ACCEPTED,
    CONTROL,
    COUNTRY,
    DETAIL,
    VERDICT,
    read_archive,
)
from quayside.sources.versioned import VersionedTable

# `Imp_2025.zip` is volume 0 of its feed and year. Additional volumes have an ID prefix: `17_Imp_2025.zip`.
ARCHIVE_NAME = r"^(\w+)_(\d{4})\.zip$"
VOLUME_ID = r"^(-?\d+)_"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
IDENTITY = ["archive_id", "feed", "archive_year"]
CHUNK_SCHEMA = (
    "archive_id bigint, feed string, archive_year int, path string, kind string, lines_before bigint, "
    "positions array<int>, lines array<string>, "
    "verdict struct<status: string, detail_member: string, detail_rows: bigint, has_control: boolean, "
    "has_lookup: boolean, headers: array<struct<header: string, bound_to: string>>, zip_bytes: binary, "
    "is_torn: boolean>"
)
PARSED_LINES = (
    f"array<struct<{', '.join(f'{name}: string' for name in (*CSV_FIELDS, 'line'))}>>"
)
BATCH_CHUNKS = 10_000
MAX_BROADCAST_ARCHIVES = 100_000
FIELD_TYPES = {"ym": "int", "hs_raw": "bigint", "value_cad": "bigint"}


def write_archives(archives: DataFrame, folder: str) -> None:
    """Write (archive_id, file_name, zip_bytes) rows as ZIP files."""
    name = concat_ws("_", col("archive_id").cast("string"), url_encode("file_name"))
    write_files(
        archives.select(name.alias("name"), col("zip_bytes").alias("content")), folder
    )


def read_archives(
    spark: SparkSession, folder: str, years: Collection[int] | None = None
) -> DataFrame:
    """List the ZIP files under a directory. If `years` is given, files for other years are never opened."""
    pattern = r".*\.zip" if years is None else rf".*_({'|'.join(map(str, years))})\.zip"
    return _as_archives(list_files(spark, folder, pattern))


def find_empty_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-byte ZIP files under a directory."""
    return _as_archives(list_files(spark, folder, r".*\.zip", only_empty=True))


def stream_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ZIP files as they arrive in a directory. Spark's file stream source skips empty files."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return _as_archives(
        reader.options(pathGlobFilter="*.zip", **LANDING_OPTIONS).load(folder)
    )


def _as_archives(files: DataFrame) -> DataFrame:
    name = substring_index("path", "/", -1)
    volume_id = regexp_extract(name, VOLUME_ID, 1).try_cast("bigint")
    return files.select(
        coalesce(volume_id, lit(0)).alias("archive_id"),
        regexp_replace(name, VOLUME_ID, "").alias("file_name"),
        "path",
        "length",
    )


def unpack(
    archives: DataFrame, kinds: Collection[str] = (DETAIL, CONTROL, COUNTRY)
) -> DataFrame:
    """Extract each archive into chunks of unparsed lines and one validation result, distinguished by `kind`.

    Catalyst cannot push filters into Python, so `kinds` selects the lines to read. Materialize the result,
    or an aggregate of it, then filter it with `drop_corrupt_archive_lines`.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in _read_chunks(batches, kinds):
            buffer.append(chunk)
            buffered_bytes += chunk["lines"].nbytes + len(
                chunk.get("verdict", {}).get("zip_bytes") or b""
            )
            if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_CHUNKS:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    normalized_archives = archives.select(
        "archive_id",
        regexp_extract("file_name", ARCHIVE_NAME, 1).alias("feed"),
        regexp_extract("file_name", ARCHIVE_NAME, 2)
        .try_cast("int")
        .alias("archive_year"),
        (
            "path"
            if "path" in archives.columns
            else lit(None).cast("string").alias("path")
        ),
        (
            "zip_bytes"
            if "zip_bytes" in archives.columns
            else lit(None).cast("binary").alias("zip_bytes")
        ),
    )
    return normalized_archives.mapInArrow(unpack_partition, schema)


def _read_chunks(
    batches: Iterator[pa.RecordBatch], kinds: Collection[str]
) -> Iterator[dict]:
    feeds = {feed.name: feed for feed in FEEDS}
    chunk_defaults = {
        "positions": [None] * len(CSV_FIELDS),
        "lines": pa.array([], pa.string()),
    }
    for batch in batches:
        for archive_key, zip_bytes in zip(
            batch.select([*IDENTITY, "path"]).to_pylist(), batch["zip_bytes"]
        ):
            content = zip_bytes.as_py()
            with (
                open_file(archive_key["path"])
                if archive_key["path"]
                else io.BytesIO(content)
            ) as file:
                for chunk_index, chunk in enumerate(
                    read_archive(file, feeds.get(archive_key["feed"]), kinds)
                ):
                    if (
                        chunk["kind"] == VERDICT
                        and chunk["verdict"]["status"] != ACCEPTED
                    ):
                        chunk["verdict"] |= {
                            "zip_bytes": content,
                            "is_torn": chunk_index > 0,
                        }
                    yield archive_key | chunk_defaults | chunk


def _to_record_batch(chunks: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Combine chunks from one or more archives into one Arrow batch without converting lines to Python objects."""
    lines = [chunk.pop("lines") for chunk in chunks]
    offsets = pa.array([0, *accumulate(map(len, lines))], pa.int32())
    return _with_lines(
        pa.RecordBatch.from_pylist(chunks, schema), offsets, pa.concat_arrays(lines)
    )


def _with_lines(
    chunks: pa.RecordBatch, offsets: pa.Array, lines: pa.Array
) -> pa.RecordBatch:
    lines_per_chunk = pa.ListArray.from_arrays(offsets, lines)
    return chunks.set_column(
        chunks.schema.get_field_index("lines"), "lines", lines_per_chunk
    )


def _split_batch(chunks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about `BATCH_BYTES` of lines, since parsing uses several times that much memory."""
    start, slice_bytes = 0, 0
    for end, chunk_lines in enumerate(chunks["lines"], 1):
        slice_bytes += chunk_lines.values.nbytes
        if slice_bytes >= BATCH_BYTES or end == len(chunks):
            yield chunks[start:end]
            start, slice_bytes = end, 0


def _parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse CSV records into raw string fields. Lines from country files are left unparsed.

    Chunks with the same column layout are parsed together to minimize the overhead of small archives.
    """
    for batch in chain.from_iterable(map(_split_batch, batches)):
        indices_by_layout = defaultdict(list)
        for index, (kind, positions) in enumerate(
            zip(batch["kind"].to_pylist(), batch["positions"].to_pylist())
        ):
            indices_by_layout[kind, tuple(positions)].append(index)
        for (kind, positions), indices in indices_by_layout.items():
            layout_batch = batch.take(indices)
            lines = layout_batch["lines"].flatten().cast(pa.string())
            country_lines = (
                lines if kind == COUNTRY else pa.nulls(len(lines), pa.string())
            )
            parsed = pa.StructArray.from_arrays(
                [*pick_columns(lines, positions), country_lines], [*CSV_FIELDS, "line"]
            )
            yield _with_lines(layout_batch, layout_batch["lines"].offsets, parsed)


def records(chunks: DataFrame) -> DataFrame:
    """Parse the output of `unpack` into one typed row per line and one row per validation result.

    Chunks are rebalanced before parsing. This distributes large archives across tasks and coalesces
    small archives of the same feed and year.
    """
    rebalanced = chunks.hint("rebalance", "feed", "archive_year", "lines_before")
    parsed = rebalanced.mapInArrow(
        _parse_chunks, chunks.withColumn("lines", lit(None).cast(PARSED_LINES)).schema
    )
    exploded = parsed.select("*", posexplode_outer("lines").alias("index", "raw"))
    row_no = (col("lines_before") + col("index") + 1).alias("row_no")
    fields = (_cast_field(col(f"raw.{name}"), name) for name in CSV_FIELDS)
    return exploded.select(
        *IDENTITY, "path", "kind", row_no, *fields, "raw.line", "verdict"
    )


def _cast_field(text: Column, name: str) -> Column:
    """Cast a raw CSV field to its column type. Empty strings and invalid integers become null."""
    return when(text != "", text).try_cast(FIELD_TYPES.get(name, "string")).alias(name)


def drop_corrupt_archive_lines(
    df: DataFrame, is_torn: str = "verdict.is_torn"
) -> DataFrame:
    """Drop lines of archives that failed mid-read from materialized `unpack` output, keeping validation results."""
    archive_key = struct(*IDENTITY, "path")
    corrupt_keys = df.where(is_torn).select(archive_key.alias("damaged"))
    if (
        len(collected := corrupt_keys.limit(MAX_BROADCAST_ARCHIVES + 1).toArrow())
        <= MAX_BROADCAST_ARCHIVES
    ):
        corrupt_keys = (
            broadcast(df.sparkSession.createDataFrame(collected))
            if len(collected)
            else corrupt_keys.limit(0)
        )
    return df.join(
        corrupt_keys,
        (archive_key == col("damaged")) & (col("kind") != VERDICT),
        "left_anti",
    )


def detail_rows(chunks: DataFrame) -> DataFrame:
    """Return the detail lines of accepted archives, including invalid codes and duplicates."""
    details = records(drop_corrupt_archive_lines(chunks).where(col("kind") == DETAIL))
    return details.select("archive_id", "row_no", "feed", "archive_year", *CSV_FIELDS)


def archive_lines(
    spark: SparkSession, folder: str, feeds: Collection[Feed]
) -> DataFrame:
    """Read the given feeds' detail lines, at full product granularity, from accepted ZIP files under a directory."""
    is_requested_feed = regexp_extract("file_name", ARCHIVE_NAME, 1).isin(
        [feed.name for feed in feeds]
    )
    chunks = materialize(
        unpack(read_archives(spark, folder).where(is_requested_feed), [DETAIL])
    )
    return detail_rows(chunks).where(col("ym").isNotNull())


def validate_archives(chunks: DataFrame) -> DataFrame:
    """Return one row per archive with its validation status and a summary of its contents."""
    return chunks.where(col("kind") == VERDICT).select(*IDENTITY, "path", "verdict.*")


def quarantine_archives(
    validation_results: DataFrame, quarantine: VersionedTable
) -> None:
    """Add rejected archives to the quarantine table without duplicates, storing the file path or else the bytes."""
    rejected = validation_results.where(col("status") != ACCEPTED)
    quarantine.fold(rejected, DataFrame.distinct)


def summarize_header_layouts(chunks: DataFrame) -> DataFrame:
    """Summarize each feed's header variants with their mapped column, archive count and year range."""
    headers = validate_archives(chunks).select(
        "feed", "archive_year", inline("headers")
    )
    return headers.groupBy("feed", "header", "bound_to").agg(
        count("*").alias("archives"),
        F.min("archive_year").alias("first_year"),
        F.max("archive_year").alias("last_year"),
    )
