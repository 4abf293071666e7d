"""Tests that shards are balanced, contiguously numbered and deterministic, and that they co-locate similar documents."""

from __future__ import annotations

import math
import random
import zlib
from bisect import bisect
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, log1p, xxhash64

from quayside.llm import queries
from quayside.llm.sharding import assign_shards, write_shards
from quayside.llm.tables import read_corpus
from tests.llm.support import (
    physical_plan,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, create_df

SCHEMA = "doc_id bigint, text string, source string, year double"
DIMENSIONS = ["source", "year"]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot", "hot", "a", None]
    years = [None, math.nan, -math.inf, -3.0, 1999.0, 2024.0]
    rows = [
        (
            n,
            generate_text(n, rng.randrange(1, 60)),
            rng.choice(sources),
            rng.choice(years),
        )
        for n in range(400)
    ]
    rows += [(n, "small twin", rng.choice("abcdef"), float(n)) for n in range(400, 410)]
    rows += [(n, generate_text(-1, 30), "hot", 2024.0) for n in range(500, 700)]
    return [
        *rows,
        *[(1, generate_text(-2, 30), "hot", 2024.0)] * 300,
        (None, None, None, None),
        (None, "", None, None),
    ]


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(n_shards))
    assert all(
        abs(shard_size - shard_sizes.total() / n_shards)
        <= max(row.size for row in rows)
        for shard_size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_tree_shards(
    points: list[tuple], shards: range, target_bytes: float
) -> list[tuple]:
    """Return (text_crc32, shard) for each (coordinates, tiebreaker, checksum, size) point, using k-d tree splits."""
    if len(shards) == 1 or not points:
        return [(point[-2], shards[0]) for point in points]
    widths = [
        max(values) - min(values) for values in zip(*(point[0] for point in points))
    ]
    axis = widths.index(max(widths))
    n_left_shards = len(shards) // 2
    points = sorted(points, key=lambda point: (point[0][axis], point[1]))
    cumulative_sizes = [0, *accumulate(point[-1] for point in points)]
    target_left_bytes = cumulative_sizes[-1] * n_left_shards // len(shards)
    split_errors = [abs(size - target_left_bytes) for size in cumulative_sizes]
    median = points[bisect(cumulative_sizes, target_left_bytes) - 1]
    group_boundaries = [
        index
        for index in range(len(cumulative_sizes))
        if index in (0, len(points)) or points[index - 1] != points[index]
    ]
    split_index = min(group_boundaries, key=split_errors.__getitem__)
    group_size = points.count(median) * median[-1]
    split_index = (
        split_index
        if split_errors[split_index] <= target_bytes / 8 and group_size <= target_bytes
        else split_errors.index(min(split_errors))
    )
    return reference_tree_shards(
        points[:split_index], shards[:n_left_shards], target_bytes
    ) + reference_tree_shards(
        points[split_index:], shards[n_left_shards:], target_bytes
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    return add_conflicting_columns(
        create_df(spark, make_edge_case_rows(), SCHEMA),
        "size",
        "node",
        "shard",
        "slot",
        "id",
        "key",
    )


@pytest.fixture(scope="module")
def assignment(odd_docs):
    return assign_shards(odd_docs, DIMENSIONS, 7)


def test_shards_are_balanced_with_skew_duplicates_and_nulls(assignment):
    rows = assignment.collect()
    assert_balanced_and_contiguous(rows, 7)
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs]
    )
    assert (
        len({row.shard for row in rows if row.text_crc32 == zlib.crc32(b"small twin")})
        == 1
    )


def test_assignment_is_independent_of_partitioning(odd_docs, assignment):
    assert to_multiset(
        assign_shards(odd_docs.repartition(5), DIMENSIONS, 7)
    ) == to_multiset(assignment)


def test_written_shards_contain_all_rows_in_slot_order(odd_docs, assignment, tmp_path):
    write_shards(odd_docs, assignment, DIMENSIONS, str(tmp_path / "shards"))
    written_table = pq.read_table(tmp_path / "shards")
    assert to_multiset(written_table.select(["doc_id", "text"])) == to_multiset(
        [row[:2] for row in make_edge_case_rows()]
    )
    slots = pq.read_table(tmp_path / "shards" / "shard=3")["slot"].to_pylist()
    assert slots == list(range(len(slots)))


def test_splits_on_widest_dimension_until_target_size_is_reached(spark):
    rows = [(n, f"{n:092d}", "ab"[n % 2], float(n // 2)) for n in range(80)]
    doc_ids_by_shard = defaultdict(set)
    for row in assign_shards(
        create_df(spark, rows, SCHEMA), DIMENSIONS, target_bytes=2_000
    ).collect():
        doc_ids_by_shard[row.shard].add(row.doc_id)
    assert sorted(map(sorted, doc_ids_by_shard.values())) == [
        list(range(start, start + 40, 2)) for start in (0, 1, 40, 41)
    ]


@pytest.mark.parametrize("unrelated", [[], [(9999, "x" * 400, "a", 0.0)]])
def test_small_duplicate_groups_are_colocated_regardless_of_unrelated_rows(
    spark, unrelated
):
    duplicate_rows = [
        (n, f"{n // 2:092d}", "abc"[n % 3], float(n)) for n in range(2_000)
    ]
    assigned_rows = assign_shards(
        create_df(spark, duplicate_rows + unrelated, SCHEMA), DIMENSIONS, 6
    ).collect()
    assert len({(row.text_crc32, row.shard) for row in assigned_rows}) == 1_000 + len(
        unrelated
    )


def test_document_shards_matches_reference_kd_tree(spark, sample_dir, tmp_path):
    rows = list(map(tuple, read_corpus(spark, sample_dir, "documents").collect()))
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows
        + [(-n, generate_text(0, 400), "en", "hot", 2_500) for n in range(500)],
    )
    dimension_values = array(F.hash("lang"), F.hash("source"), log1p("n_chars"))
    docs = (
        read_corpus(spark, corpus_dir, "documents")
        .select("text", xxhash64("text"), dimension_values)
        .collect()
    )
    bounds = [(min(values), max(values)) for values in zip(*(doc[2] for doc in docs))]
    min_coords_by_text = {}
    for text, _, values in docs:
        quantised_coords = [
            math.floor((value - low) * (4094 / (high - low)))
            for value, (low, high) in zip(values, bounds)
        ]
        min_coords_by_text[text] = list(
            map(min, quantised_coords, min_coords_by_text.get(text, quantised_coords))
        )
    points = [
        (
            min_coords_by_text[text],
            text_hash % 2**26,
            zlib.crc32(text.encode()),
            len(text.encode()) + 8,
        )
        for text, text_hash, _ in docs
    ]
    expected = reference_tree_shards(
        points, range(24), sum(point[-1] for point in points) / 24
    )
    assert to_multiset(
        queries.document_shards(spark, corpus_dir), "text_crc32", "shard"
    ) == to_multiset(expected)


def test_handles_fewer_rows_than_shards_and_oversized_text(spark):
    rows = [(1, "x" * 1_000_000, None, None), (2, "y", None, None)]
    assigned_rows = assign_shards(create_df(spark, rows, SCHEMA), [], 4).collect()
    assert sorted(row.size for row in assigned_rows) == [9, 1_000_008]
    assert (
        len({(row.shard, row.slot) for row in assigned_rows if 0 <= row.shard < 4}) == 2
    )
    assert assign_shards(create_df(spark, [], SCHEMA), DIMENSIONS, 4).collect() == []


def test_document_shards_are_balanced_without_python_udfs(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )
    rows = result_df.collect()
    assert_balanced_and_contiguous(rows, 24)
    assert to_multiset([row[:1] for row in rows]) == to_multiset(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id"])
    )
