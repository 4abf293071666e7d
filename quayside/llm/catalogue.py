"""Index a benchmark of any size as a Parquet table in shared storage, so each shard reads only candidate matches.

Each window has an anchor: its five consecutive words with the most letters, which are likely to be the rarest.
Adjacent windows that share an anchor form a passage. Passages are sorted by anchor hash and written in small
row groups, so looking up a shard's passages takes only binary searches and a few small reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline

from quayside.llm.blocks import (
    block_udf,
    items,
    lists,
    offsets,
    concat_ranges,
    records,
    run_starts,
    to_utf8_bytes,
)
from quayside.llm.words import TokenizedTexts, split_words
from quayside.session import work_folder
from quayside.sources.files import HadoopFileSystem, resolve_arrow_filesystem

ANCHOR_WORDS = 5
FILE_ROWS, ROW_GROUP_BYTES = 1 << 18, 32 << 10
# Each task caches the anchors of this many files, covering about 200 MB of benchmark data. The rest are reread.
MAX_CACHED_FILES = 32
GROUPS_PER_READ, PASSAGES_PER_BATCH = 64, 20_000


@dataclass(frozen=True)
class Catalogue:
    """A benchmark index, described by its Parquet files and its distinct anchor lengths in words."""

    files: tuple[str, ...]
    anchor_words: tuple[int, ...]
    directories: dict[str, tuple[pq.FileMetaData, np.ndarray, np.ndarray]] = field(
        default_factory=dict
    )

    @classmethod
    def write(
        cls,
        benchmark_df: DataFrame,
        window_words: int,
        max_rows_per_file: int = FILE_ROWS,
    ) -> Catalogue:
        """Index all windows of `benchmark_df` (item_id, text). Only metadata such as file names reaches the driver."""
        spark = benchmark_df.sparkSession
        output_dir = work_folder(spark, "benchmark")
        return_type = "array<struct<anchor bigint, anchor_words bigint, text binary>>"
        passages_udf = block_udf(
            partial(_extract_passages, window_words), return_type, block_size=1 << 19
        )
        distinct_df = benchmark_df.select(
            col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
        ).distinct()
        passages_df = (
            distinct_df.select("item_id", inline(passages_udf("text")))
            .distinct()
            .orderBy("anchor", "item_id")
        )
        parquet_options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.enable.dictionary": False,
        }
        passages_df.write.options(
            maxRecordsPerFile=max_rows_per_file, **parquet_options
        ).parquet(output_dir)
        widths = (
            spark.read.schema(passages_df.schema)
            .parquet(output_dir)
            .agg(collect_set("anchor_words"))
            .first()[0]
        )
        return cls(
            tuple(
                entry.path
                for entry in HadoopFileSystem(spark).entries(output_dir)
                if widths
            ),
            tuple(widths),
        )

    def passages_in(self, words: TokenizedTexts) -> Iterator[pa.Table]:
        """Yield the `item_id` and `text` of every passage whose anchor occurs in `words`, in bounded-size batches."""
        positions = np.arange(len(words.ids))
        ngram_hashes = [
            words.hashes(positions, np.full_like(positions, width))
            for width in self.anchor_words
        ]
        keys, buffer = (
            np.sort(np.array(ngram_hashes, np.uint64).view(np.int64), axis=None),
            [],
        )
        keys = keys[run_starts(keys)]
        for passages in (
            passages for path in self.files for passages in self._read(path, keys)
        ):
            buffer.append(passages)
            if sum(map(len, buffer)) >= PASSAGES_PER_BATCH:
                yield pa.concat_tables(buffer)
                buffer = []
        if buffer:
            yield pa.concat_tables(buffer)

    def _read(self, path: str, keys: np.ndarray) -> Iterator[pa.Table]:
        metadata, anchors, row_group_offsets = self._directory(path)
        keys = keys[
            np.searchsorted(keys, anchors[0]) : np.searchsorted(
                keys, anchors[-1], "right"
            )
        ]
        keys = keys[anchors[np.searchsorted(anchors, keys)] == keys]
        starts, ends = (
            np.searchsorted(anchors, keys, side) for side in ("left", "right")
        )
        row_groups = np.unique(
            np.searchsorted(
                row_group_offsets, concat_ranges(starts, ends - starts), "right"
            )
            - 1
        )
        for row_group_batch in batched(row_groups.tolist(), GROUPS_PER_READ):
            with _open(path, metadata) as file:
                table = file.read_row_groups(
                    row_group_batch, ["anchor", "item_id", "text"], use_threads=False
                )
            yield table.filter(np.isin(table["anchor"].to_numpy(), keys))

    def _directory(self, path: str) -> tuple[pq.FileMetaData, np.ndarray, np.ndarray]:
        """Return a file's Parquet footer, anchor hashes and row group offsets, from the cache if available."""
        if path in self.directories:
            return self.directories[path]
        with _open(path) as file:
            row_counts = [
                file.metadata.row_group(group).num_rows
                for group in range(file.num_row_groups)
            ]
            file_index = (
                file.metadata,
                file.read(["anchor"], use_threads=False)["anchor"].to_numpy(),
                offsets(row_counts),
            )
        if len(self.directories) < MAX_CACHED_FILES:
            self.directories[path] = file_index
        return file_index


def _open(path: str, metadata: pq.FileMetaData | None = None) -> pq.ParquetFile:
    file_system, fs_path = resolve_arrow_filesystem(path)
    return pq.ParquetFile(fs_path, metadata=metadata, filesystem=file_system)


def _extract_passages(window_words: int, block: pa.Array) -> pa.ListArray:
    texts = items(block)
    words = split_words(texts)
    row_indices, window_starts, window_lengths = words.runs(window_words)
    anchor_widths = np.minimum(window_lengths, ANCHOR_WORDS)
    letter_offsets = offsets(words.edges[:, 1] - words.edges[:, 0])
    candidates = window_starts[:, None] + np.minimum(
        np.arange(max(1, window_words - ANCHOR_WORDS + 1)),
        (window_lengths - anchor_widths)[:, None],
    )
    anchor_starts = window_starts + (
        letter_offsets[candidates + anchor_widths[:, None]] - letter_offsets[candidates]
    ).argmax(axis=1)
    first_windows = run_starts(anchor_starts)
    last_windows = first_windows + np.diff(first_windows, append=len(anchor_starts)) - 1
    spans = np.column_stack(
        [
            row_indices[first_windows],
            *words.byte_spans(
                window_starts[first_windows],
                (window_starts + window_lengths - 1)[last_windows],
            ),
        ]
    )
    passages = records(
        anchor=words.hashes(
            anchor_starts[first_windows], anchor_widths[first_windows]
        ).view(np.int64),
        anchor_words=anchor_widths[first_windows],
        text=pa.array(
            [texts[row][start:end] for row, start, end in spans.tolist()], pa.binary()
        ),
    )
    return lists(row_indices[first_windows], passages, len(texts))
