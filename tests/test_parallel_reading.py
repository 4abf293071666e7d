"""Tests that a single archive is parsed in parallel and that archives are partitioned by file size."""

from __future__ import annotations

import csv
import io
import random
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, spark_partition_id

from quayside.schemas import IMPORTS
from quayside.sources import archives, delimited, unzip
from quayside.sources.delimited import pick_columns, iter_record_blocks
from quayside.sources.files import TASK_BYTES, partition_by_size
from quayside.streaming import feeds
from tests.support import make_zip

HEADER = "Year,HS,Country,Province,Value\n"
CSV_FUZZ_TOKENS = [
    '"',
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\N{NO-BREAK SPACE}",
    "a",
    "é",
    "\0",
]


def assert_matches_csv_module(text: str, block_chars: int) -> None:
    rows = [
        row
        for row in csv.reader(io.StringIO(text, newline=""))
        if len(row) > 1 or "".join(row).strip()
    ]
    width = 1 + max(map(len, rows), default=0)
    blocks = (
        pick_columns(block, range(width))
        for block in iter_record_blocks(io.StringIO(text, newline=""), block_chars)
    )
    parsed = [
        list(row)
        for columns in blocks
        for row in zip(*(column.to_pylist() for column in columns))
    ]
    assert parsed == [row + [None] * (width - len(row)) for row in rows]


def lengths_by_task(files_df) -> list[list[int]]:
    task_lengths = defaultdict(list)
    for partition_id, length in files_df.select(
        spark_partition_id(), "length"
    ).collect():
        task_lengths[partition_id].append(length)
    return [
        sorted(task_lengths[partition_id], reverse=True)
        for partition_id in sorted(task_lengths)
    ]


@settings(deadline=None, max_examples=1500, derandomize=True)
@given(
    st.lists(st.sampled_from(CSV_FUZZ_TOKENS), max_size=40).map("".join),
    st.integers(1, 50),
)
def test_blocks_split_on_record_boundaries_with_arbitrary_quoting(text, block_chars):
    assert_matches_csv_module(text, block_chars)


def test_parser_matches_csv_module_on_exhaustive_short_inputs():
    for chars in product('",\na', repeat=6):
        assert_matches_csv_module("".join(chars), 4)


def test_large_archive_is_parsed_in_parallel_and_preserves_row_numbers(spark, tmp_path):
    rng, row_count = random.Random(0), 400_000
    text = "".join(
        f'202401,{rng.getrandbits(30)},"B,R",ON,{n}\r\n' + "\r\n" * (n % 1000 == 0)
        for n in range(row_count)
    )
    (tmp_path / "Imp_2024.zip").write_bytes(make_zip({"ODPFN014_1.csv": HEADER + text}))

    detail_df = archives.detail_rows(
        archives.unpack(archives.read_archives(spark, str(tmp_path)))
    )

    is_valid = (col("row_no") == col("value_cad") + 1) & (col("country_code") == "B,R")
    valid_counts = [
        count
        for _, count in detail_df.groupBy(spark_partition_id())
        .agg(count_if(is_valid))
        .collect()
    ]
    assert (
        sum(valid_counts) == row_count
        and len(valid_counts) >= 3
        and max(valid_counts) < row_count / 2
    )
    plan = detail_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("_parse_chunks") < plan.index("REBALANCE")


def test_unclosed_quote_marks_large_member_unreadable(monkeypatch):
    monkeypatch.setattr(delimited, "MAX_RECORD_BYTES", 3 << 20)
    content = make_zip(
        {"ODPFN014_1.csv": HEADER + '202401,1,"BR' + "202401,1,BR,ON,5\n" * 300_000}
    )
    *_, last_record = unzip.read_archive(io.BytesIO(content), IMPORTS, [unzip.DETAIL])
    assert last_record["verdict"]["status"] == unzip.UNREADABLE


@pytest.mark.parametrize("n_huge", [0, 3, 40])
def test_huge_files_are_ordered_first_in_dedicated_partitions(spark, n_huge):
    lengths = [TASK_BYTES * (1 + n % 50) for n in range(n_huge)] + list(range(2000))
    random.Random(0).shuffle(lengths)
    listing = pa.table({"path": list(map(str, range(len(lengths)))), "length": lengths})
    task_lengths = lengths_by_task(partition_by_size(spark, listing))
    assert task_lengths[:n_huge] == [
        [length] for length in sorted(lengths, reverse=True)[:n_huge]
    ]
    assert sorted(sum(task_lengths, [])) == sorted(lengths)
    assert (
        max(map(len, task_lengths[n_huge:])) - min(map(len, task_lengths[n_huge:])) <= 1
    )


def test_large_archives_get_separate_tasks_in_batch_and_streaming(
    spark, warehouse, tmp_path, monkeypatch
):
    (landing_dir := tmp_path / "landing").mkdir()
    n_large = min(4, spark.sparkContext.defaultParallelism)
    line = "202401,1,BR,ON,5\n"
    for index in range(60):
        line_count = 50_000 if index % 8 == 0 and index < 8 * n_large else 1
        (landing_dir / f"{index}_Imp_2024.zip").write_bytes(
            make_zip({"ODPFN014_1.csv": HEADER + line * line_count}, 0)
        )
    file_dfs = [archives.read_archives(spark, str(landing_dir))]
    original_digest = feeds.digest_archives
    monkeypatch.setattr(
        feeds,
        "digest_archives",
        lambda files: file_dfs.append(files) or original_digest(files),
    )

    feeds.follow_archives(str(landing_dir), warehouse, str(tmp_path / "job"))

    assert len(file_dfs) == 2
    for files in file_dfs:
        large_file_counts = [
            sum(length > 100_000 for length in lengths)
            for lengths in lengths_by_task(files)
        ]
        assert sum(large_file_counts) == n_large and max(large_file_counts) == 1
