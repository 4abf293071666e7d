"""Test min-max hashing against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.llm import groups, minhash, queries
from quayside.llm.minhash import (
    MinMaxHash,
    drop_minhash_duplicates,
    find_minhash_groups,
)
from tests.llm.support import (
    documents,
    create_numbered_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset


def reference_groups(rows: list[tuple], width: int, percent: int = 80) -> list[tuple]:
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(doc[n : n + width]) for n in range(max(1, len(doc) - width + 1)) if doc}
        for doc in tokenized_docs
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    ]
    min_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def words(prefix: str, numbers: range | list[int]) -> str:
    return " ".join(f"{prefix}{number}" for number in numbers)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs compared in each pass of the operator."""
    counts, original_fn = [], minhash._confirmed
    monkeypatch.setattr(
        minhash,
        "_confirmed",
        lambda *args: counts.append(args[0].count()) or original_fn(*args),
    )
    return counts


def test_similarity_estimate_is_unbiased_with_lower_variance_than_independent_hashes():
    hasher = MinMaxHash(shingle_words=1)
    n_pairs = 4000
    texts = [
        words(f"p{pair}w", span).encode()
        for pair in range(n_pairs)
        for span in (range(3), range(1, 4))
    ]
    signatures = hasher.signatures(hasher.hashed_sets(pa.array(texts)))
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (
        signatures.shape[1] == 2 * hasher.permutations and hasher.miss_chance() < 1e-8
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.002)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / signatures.shape[1]


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "a",
        "A",
        "a b",
        "b a",
        "É",
        "é",
        "x y z x y z x y z",
        "X\ty z x y z x",
        long_text,
    ]
    texts += [
        apply_random_edits(long_text, 300, 0),
        long_text[: len(long_text) // 2],
        *(words("c", range(n, n + 60)) for n in range(0, 60, 5)),
    ]
    texts += [
        words("t", range(104)),
        words("t", range(84)),
        words("u", range(104)),
        words("u", range(83)),
    ]
    rows = [
        *enumerate(texts),
        (4, "a"),
        (4, "another text"),
        (None, "a"),
        (None, "no id"),
        (None, None),
        (-5, long_text),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "node", "size", "source", "kept", "salt"
    )
    assert to_multiset(find_minhash_groups(docs_df)) == to_multiset(
        reference_groups(rows, 5)
    )


def test_finds_all_matches_with_oversized_buckets_and_broadcast_disabled(
    spark, monkeypatch, compared
):
    monkeypatch.setattr(minhash, "TILE_MEMBERS", 16)
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(2)
    texts = [
        words("w", [*range(12), *rng.sample(range(12, 34), 6)]) for _ in range(120)
    ]
    expected = reference_groups(list(enumerate(texts)), 1)
    assert to_multiset(
        find_minhash_groups(
            create_numbered_documents(spark, texts), MinMaxHash(shingle_words=1)
        )
    ) == to_multiset(expected)
    assert len(compared) == 3 and 1 < sum(row[-1] for row in expected) < 60


def test_near_duplicates_and_shared_passages_need_few_comparisons_per_document(
    spark, compared
):
    near_duplicates = [
        apply_random_edits(words("c", range(200)), 2, seed) for seed in range(400)
    ]
    shared_passage_texts = [
        f"{words('p', range(100))} {words(f'own{n}w', range(3 + n % 40))}"
        for n in range(600)
    ]
    rows = list(enumerate(near_duplicates + shared_passage_texts))
    assert to_multiset(find_minhash_groups(documents(spark, rows))) == to_multiset(
        reference_groups(rows, 5)
    )
    assert sum(compared) < 10 * len(rows)


def test_band_size_scales_with_threshold():
    assert [MinMaxHash(percent=percent).band_rows for percent in (10, 50, 80, 100)] == [
        1,
        2,
        5,
        120,
    ]
    for invalid_kwargs in ({"percent": 5}, {"band_rows": 0}, {"band_rows": 7}):
        with pytest.raises(ValueError):
            MinMaxHash(**invalid_kwargs)


def test_finds_all_matches_at_lower_threshold(spark):
    spans = (range(30), range(10, 40), range(21, 51))
    rows = list(
        enumerate(words(f"g{group}w", span) for group in range(60) for span in spans)
    )
    expected = reference_groups(rows, 1, percent=50)
    assert sum(row[-1] for row in expected) == 120
    assert to_multiset(
        find_minhash_groups(
            documents(spark, rows), MinMaxHash(shingle_words=1, percent=50)
        )
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_minhash_groups(documents(spark, [])).collect()
        == drop_minhash_duplicates(documents(spark, [])).collect()
        == []
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = words("w", range(300))
    retained_rows = [
        (2, apply_random_edits(text, 1, 0)),
        (2, "another text"),
        (7, None),
        (8, None),
        (9, ""),
        (None, "no id"),
    ]
    duplicate_rows = [
        (None, text),
        (3, text),
        (4, apply_random_edits(text, 2, 1)),
        retained_rows[0],
        retained_rows[2],
        retained_rows[-1],
    ]
    docs_df, expected_df = (
        add_conflicting_columns(documents(spark, rows), "identity", "row")
        for rows in (duplicate_rows + retained_rows, retained_rows)
    )
    deduped_df = drop_minhash_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df.toArrow()
    ) == to_multiset(expected_df.toArrow())


def test_jaccard_groups_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert to_multiset(queries.jaccard_groups(spark, sample_dir)) == to_multiset(
        reference_groups(rows, 4)
    )
