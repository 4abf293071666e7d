"""File operations on the file system that the Spark session is configured for."""

from __future__ import annotations

import heapq
import io
import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import get_java_class
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from quayside.session import session_setting, limit_batch_size, work_folder

READ_BUFFER_BYTES = 1 << 20
TASK_BYTES = 16 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 64 << 10


class Entry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    path: str
    size: int
    is_folder: bool


class HadoopFileSystem:
    """A minimal wrapper around the Hadoop FileSystem API that takes string paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._java("fs.Path")
        self._checksummed = get_java_class(self._java("fs.ChecksumFileSystem"))

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        fs = hadoop_path.getFileSystem(self._conf)
        # Use the raw file system, or Hadoop would leave a hidden checksum file next to each local output file.
        return (
            fs.getRawFileSystem() if self._checksummed.isInstance(fs) else fs
        ), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the absolute path including its scheme, so that it resolves identically on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entries(self, path: str) -> Iterator[Entry]:
        """Yield a directory's non-hidden entries, unordered. A file yields itself; a missing path yields nothing."""
        fs, hadoop_path = self._locate(path)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            child_path = status.getPath().toString()
            if not (name := child_path.rpartition("/")[2]).startswith(("_", ".")):
                yield Entry(name, child_path, status.getLen(), status.isDirectory())

    @contextmanager
    def scratch_folder(self) -> Iterator[str]:
        """Create a temporary directory in the shared work directory and delete it recursively on exit."""
        temp_dir = work_folder(self._spark, "scratch")
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Callers must only pass uniquely named ones they created in this run."""
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_record(self, path: str) -> dict:
        """Read a small JSON file, returning an empty dict if it does not exist."""
        return json.loads(self.read_text(path)) if self.exists(path) else {}

    def write_record(self, path: str, record: dict) -> None:
        self.compose(path, [json.dumps(record)], replace=True)

    def move(self, source: str, target: str, replace: bool = False) -> None:
        """Rename a path, atomically where supported. Raise if the target exists, unless `replace` is set."""
        fs, target_path = self._locate(target)
        if not fs.exists(target_path):
            if not fs.rename(self._path_class(source), target_path):
                raise OSError(f"Could not move {source} to {target}")
        elif replace:
            rename_enum = self._java("fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._java("fs.FileContext").getFileContext(
                fs.getUri(), self._conf
            )
            context.rename(self._path_class(source), target_path, options)
        else:
            raise FileExistsError(target)

    def compose(
        self, path: str, parts: Iterable[str | Entry], replace: bool = False
    ) -> None:
        """Concatenate strings and the first `size` bytes of other files into a temporary file, then rename it.

        Files are streamed through a small buffer and never fully loaded into memory.
        """
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        output = fs.create(temp_path)
        try:
            for part in parts:
                if isinstance(part, str):
                    output.write(part.encode())
                else:
                    self._copy(part, output)
        finally:
            output.close()
        self.move(temp_path.toString(), path, replace)

    def _copy(self, entry: Entry, output) -> None:
        fs, hadoop_path = self._locate(entry.path)
        stream = fs.open(hadoop_path)
        try:
            copy = getattr(self._gateway.jvm, "org.apache.commons.io.IOUtils").copyLarge
            copy(stream, output, 0, entry.size)
        finally:
            stream.close()


class StorageError(Exception):
    """A file system failure. It does not imply that the file is corrupt, so the task should be retried."""


class _ArrowFileWrapper(io.RawIOBase):
    """An Arrow file adapter that raises `StorageError` on read failures, to distinguish them from corrupt content."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.size = file.size()
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self.position, self.size)[whence]) < 0:
            raise OSError("Seek before the start of the file")
        self.position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = (
                self.file.read_at(len(buffer), self.position)
                if self.position < self.size
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)


def resolve_arrow_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system for a fully qualified path, and the path within that file system."""
    return arrow_fs.FileSystem.from_uri(
        quote(path, safe="/:@").replace("s3a://", "s3://", 1)
    )


@contextmanager
def open_file(path: str) -> Iterator[BinaryIO]:
    """Open a path from `list_files` for random access inside a task. Supports files of any size."""
    fs, fs_path = resolve_arrow_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        yield io.BufferedReader(
            _ArrowFileWrapper(file), min(file.size() + 1, READ_BUFFER_BYTES)
        )


def list_files(
    spark: SparkSession, directory: str, pattern: str, only_empty: bool = False
) -> DataFrame:
    """Recursively list the `path` and `length` of non-hidden files whose names match, including empty files.

    The result is balanced across tasks by `partition_by_size`.
    """
    base_uri = HadoopFileSystem(spark).qualified(directory)
    fs, root = resolve_arrow_filesystem(base_uri)
    sizes = {
        base_uri + info.path.removeprefix(root): info.size
        for info in fs.get_file_info(arrow_fs.FileSelector(root, recursive=True))
        if not (only_empty and info.size)
        if info.is_file
        and re.fullmatch(pattern, info.base_name)
        and not re.search("/[_.]", info.path[len(root) :])
    }
    listing = pa.table(
        {
            "path": pa.array(list(sizes), pa.string()),
            "length": pa.array(sizes.values(), pa.int64()),
        }
    )
    return partition_by_size(spark, listing)


def partition_by_size(spark: SparkSession, listing: pa.Table) -> DataFrame:
    """Convert a listing with `path` and `length` to a DataFrame with partitions balanced by total file size.

    Files are assigned greedily, largest first, to the least-loaded task. Large files therefore start immediately
    and in separate tasks, and a file of `TASK_BYTES` or more gets a dedicated task.
    """
    listing = listing.sort_by([("length", "descending"), ("path", "ascending")])
    costs = [length + OPEN_COST_BYTES for length in listing["length"].to_pylist()]
    min_tasks = math.ceil(sum(min(cost, TASK_BYTES) for cost in costs) / TASK_BYTES)
    n_tasks = max(1, min_tasks, min(spark.sparkContext.defaultParallelism, len(costs)))
    load_heap = [(0, task_id) for task_id in range(n_tasks)]
    task_ids = []
    for cost in costs:
        load, task_id = load_heap[0]
        heapq.heapreplace(load_heap, (load + cost, task_id))
        task_ids.append(task_id)
    assigned_df = spark.createDataFrame(
        listing.append_column("task", pa.array(task_ids, pa.int32()))
    )
    return assigned_df.repartitionById(n_tasks, "task").drop("task")


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure file streams to list and scan small files with fewer tasks.

    By default Spark runs one listing task per new file, up to 10,000, and scans at most 32 files per task.
    """
    cores = spark.sparkContext.defaultParallelism
    with (
        session_setting(
            spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
        ),
        session_setting(spark, "spark.sql.files.openCostInBytes", OPEN_COST_BYTES),
    ):
        yield


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's `content` to the file `output_dir/name`, in parallel on the executors.

    Spark has no writer for named files, so this uses Arrow's file systems, which read their
    credentials from the executors' environment. Each file is written under a hidden temporary name
    and then renamed, so a failed or retried task never publishes a partial file.
    """
    hadoop_fs = HadoopFileSystem(files_df.sparkSession)
    hadoop_fs.make_folder(output_dir)
    output_uri = hadoop_fs.qualified(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_filesystem(output_uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as output:
                    output.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    written_df = files_df.select("name", "content").mapInArrow(
        write_partition, "name string"
    )
    with limit_batch_size(files_df.sparkSession):
        written_df.write.format("noop").mode("append").save()
