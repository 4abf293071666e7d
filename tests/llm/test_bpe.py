"""Test BPE against tiktoken, using both real and random merge ranks."""

from __future__ import annotations

import hashlib
import random
import struct
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import bpe, queries
from tests.llm.support import (
    documents,
    collect_by_doc_id,
    create_numbered_documents,
    physical_plan,
    generate_text,
    add_conflicting_columns,
)

BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  I'LL\n\n\n  x \t\r\n",
    "<|endoftext|>",
    "\x00\x1c\x1d a\x85\xa0 b ᠎ ﻿",
    "漢字かな 🙂🙂 ١٢٣ é",
    "a" * 20_001,
    " " * 5_000 + "x",
    "".join(random.Random(1).choices("etaoinshr", k=30_000)),
    generate_text(1, 30_000),
]


def build_tiktoken_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[list[int]]:
    return vocabulary.encode(pa.array([text.encode() for text in texts])).to_pylist()


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(queries.get_rank_file_path())


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoder(vocabulary)


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, library):
    docs_df = add_conflicting_columns(
        create_numbered_documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    result = (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    assert sorted(result.column_names) == sorted(docs_df.columns)
    assert result["token_ids"].to_pylist() == [
        library.encode_ordinary(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert result["decoded"].to_pylist() == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]


@settings(deadline=None, max_examples=100, derandomize=True)
@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=1))
def test_arbitrary_text_encoding_matches_tiktoken(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts) == list(map(library.encode_ordinary, texts))


def test_contraction_splitting_matches_tiktoken_across_code_points(vocabulary, library):
    chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    texts = [" ".join(f"{char}'s" for char in batch) for batch in batched(chars, 4096)]
    assert encode_texts(vocabulary, texts) == list(map(library.encode_ordinary, texts))


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), min_size=8, unique=True),
    st.lists(st.text("ab", min_size=10, max_size=60), min_size=1),
)
def test_merges_lowest_rank_then_leftmost_for_arbitrary_ranks(merged_tokens, texts):
    vocabulary = bpe.Vocabulary([*BYTES, *map(str.encode, merged_tokens)])
    assert encode_texts(vocabulary, texts) == list(
        map(build_tiktoken_encoder(vocabulary).encode_ordinary, texts)
    )


def test_queue_pops_buckets_in_rank_order():
    ranks = np.random.default_rng(0).integers(0, 300_000, 5_000)
    queue, popped = bpe.RankQueue(300_000), []
    queue.push(np.append(ranks, bpe.NONE), np.arange(len(ranks) + 1))
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in positions.tolist()]
    assert popped == sorted(zip(ranks.tolist(), range(len(ranks))))


def test_special_tokens_are_never_split_or_merged():
    vocabulary = bpe.Vocabulary([*BYTES, b"!<"], specials=["<s>"])
    assert encode_texts(vocabulary, ["!<s><s>!<"]) == [[ord("!"), 257, 257, 256]]


def test_lists_with_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate([None, [], [64, None], [-1], [64, 10**6], [64]])
    docs_df = spark.createDataFrame(list(rows), "doc_id bigint, token_ids array<int>")
    assert collect_by_doc_id(bpe.decode(docs_df, vocabulary), "decoded") == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_preserves_duplicate_rows_and_handles_empty_input(spark, vocabulary):
    assert (
        len(
            set(
                map(
                    str,
                    rows := bpe.encode(
                        documents(spark, [(None, "a b")] * 2), vocabulary
                    ).collect(),
                )
            )
        )
        == 1
    )
    assert len(rows) == 2
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_token_round_trip_encodes_each_document_once_without_shuffle(
    spark, sample_dir, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result_df = queries.token_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("makeValid") == 1
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        map(build_expected_row, docs["doc_id"], docs["text"])
    )
