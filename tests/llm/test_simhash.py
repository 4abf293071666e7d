"""Tests for SimHash fingerprints, similar pairs and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from quayside.llm import queries
from quayside.llm.components import find_connected_components
from quayside.llm.simhash import (
    drop_near_duplicates,
    find_similar_fingerprint_pairs,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import to_multiset, create_df

LONG_TEXT = generate_text(1, 3_000)
ROWS = [
    (8, None),
    (7, ""),
    (9, " \t\n"),
    (3, "Two  Words"),
    (2, "two\vwords"),
    (4, "two\xa0words"),
    (5, "É a b c d"),
    (6, "é a b c d"),
    (21, LONG_TEXT),
    (20, LONG_TEXT + " and more"),
    (20, LONG_TEXT + " and more"),
    (None, "before " + LONG_TEXT),
    (None, generate_text(2)),
    (20, generate_text(3, 20_000)),
]


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = (
        np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def reference_edges(
    fingerprints: list[int], max_distance: int = 4
) -> set[tuple[int, int]]:
    values = np.unique(np.array(fingerprints, np.int64))
    within_distance = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return {
        (values[i].item(), values[j].item())
        for i, j in zip(*np.nonzero(np.triu(within_distance, 1)))
    }


def reference_components(edges, nodes=()) -> dict[int, frozenset[int]]:
    components = {
        node: frozenset([node])
        for node in (*nodes, *(node for edge in edges for node in edge))
    }
    for src, dst in edges:
        components |= dict.fromkeys(
            components[src] | components[dst], components[src] | components[dst]
        )
    return components


def reference_result(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components(
        reference_edges([fingerprint for _, fingerprint in doc_fingerprints]),
        [fingerprint for _, fingerprint in doc_fingerprints],
    )
    min_id_by_component = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(
            row for row in doc_fingerprints if row[0] is not None
        )[::-1]
    }
    return [
        (doc_id, fingerprint, min_id_by_component.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(600)
    )
    return list({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})


@pytest.mark.parametrize(
    "max_distance, options",
    [
        (4, {}),
        (4, {"tile_rows": 5}),
        (5, {"max_chance_matches": 0}),
        (1, {"tile_rows": 1}),
    ],
)
def test_similarity_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, options
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    pairs = (
        find_similar_fingerprint_pairs(fingerprints_df, max_distance, **options)
        .distinct()
        .collect()
    )
    assert {tuple(sorted(pair)) for pair in pairs} == reference_edges(
        fingerprints, max_distance
    )


def test_connected_components_merge_long_chains_and_hubs_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, neighbour) for neighbour in range(400, 600)),
        (1000, 1001),
        (1001, 1000),
    ]
    roots_df = find_connected_components(
        create_df(spark, edges, "node bigint, other bigint").repartition(8)
    )
    assert to_multiset(roots_df) == to_multiset(
        [
            (node, min(component))
            for node, component in reference_components(edges).items()
            if node != min(component)
        ]
    )


def test_near_duplicate_groups_match_reference_on_edge_cases(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ROWS), "fingerprint", "id", "salt", "root", "component_id"
    )
    expected = reference_result(ROWS)
    assert [row[2] for row in expected] == [
        7,
        7,
        7,
        2,
        2,
        4,
        5,
        6,
        20,
        20,
        20,
        20,
        None,
        20,
    ]
    assert to_multiset(
        find_near_duplicate_groups(docs_df.repartition(3))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = add_conflicting_columns(documents(spark, ROWS), "identity", "row", "copy")
    deduplicated_df = drop_near_duplicates(docs_df.repartition(3))
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [ROWS[index] for index in (1, 4, 5, 6, 7, 9, 12, 13)]
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_matches_reference_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = reference_result(list(zip(docs["doc_id"], docs["text"])))
    assert to_multiset(queries.simhash_groups(spark, sample_dir)) == to_multiset(
        [
            (doc_id, f"{fingerprint % 2**64:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ]
    )
