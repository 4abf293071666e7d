"""Tests for the prefix trie and tree contraction against in-memory reference implementations, using synthetic turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from quayside.llm import queries
from quayside.llm.contraction import RAKED, SPLICED, contract, expand, generate_node_id
from quayside.llm.prefix_trie import (
    build_conversation_steps,
    build_prefix_trie,
    compute_trie_paths,
    with_last_turns,
)
from quayside.session import materialize
from tests.llm.support import CORPUS_SCHEMAS, add_conflicting_columns, write_corpus
from tests.support import to_multiset, create_df


def ordered_turns(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def reference_trie(
    conversations: dict[int | None, list[tuple[str, str]]],
) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])

    def get_conv_ids(node: tuple) -> list[int]:
        return sorted(set(conv_ids_by_prefix[node]) - {None})

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for turn in children[node]
                for descendant in get_subtree((*node, turn))
            ),
        ]

    return [
        (
            min(get_conv_ids(node), default=None),
            len(node),
            min(get_conv_ids(node[:-1]), default=None) if node else None,
            len(conv_ids_by_prefix[node]),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(conv_ids_by_prefix[descendant]) - 1) * len(descendant[-1][1])
                for descendant in get_subtree(node)
                if descendant
            ),
            hashlib.sha256(
                b",".join(
                    b"%d" % n
                    for n in get_conv_ids(node)
                    if len(conversations[n]) == len(node)
                )
            ).hexdigest(),
        )
        for node in conv_ids_by_prefix
    ]


def test_high_fanout_trie_matches_reference_on_edge_cases(spark):
    rng = random.Random(0)
    messages = [
        ("user", "hi"),
        ("user", "é🙂"),
        ("use", "rhi"),
        ("assistant", "hi"),
        (None, None),
        ("", ""),
    ]
    conv_ids = [None, None, *range(-3, 120)]
    turn_numbers = [None, -1, 0, 1, 1, 2, 2**40]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), *rng.choice(messages))
        for _ in range(400)
    ]
    rows += [
        (200 + n, turn, "user", str(turn))
        for n in range(3)
        for turn in range(4 + 3 * n)
    ]
    rows += [(300 + n, 0, "user", "x" * 200_000 + str(n // 2)) for n in range(3)]
    rows += [(1000 + 7 * n, 0, "user", "the same") for n in range(3000)]
    steps_df = build_conversation_steps(
        add_conflicting_columns(
            create_df(spark, rows, CORPUS_SCHEMAS["conversations"]), "depth", "count"
        )
    )
    empty_conversations_df = create_df(
        spark, [(-9,), (10**12,), (5,), (5,)], "conv_id bigint"
    )
    trie_df = build_prefix_trie(
        add_conflicting_columns(steps_df, "node", "lane"),
        empty_conversations_df,
        lane_turns=3,
    )
    assert to_multiset(trie_df) == to_multiset(
        reference_trie({-9: [], 10**12: []} | ordered_turns(rows))
    )


def test_trie_paths_match_prefix_cache_populated_in_id_order(spark):
    rng = random.Random(2)
    messages = [("user", "hi"), ("user", "é🙂!"), ("assistant", "hi"), (None, None)]
    rows = [
        (
            rng.choice([None, *range(-3, 80)]),
            rng.choice([None, 0, 1, 2]),
            *rng.choice(messages),
        )
        for _ in range(250)
    ]
    conversations, cache, expected = ordered_turns(rows), {}, []
    for conv_id in sorted(conversations, key=lambda n: (n is None, n)):
        turns = conversations[conv_id]
        prefixes = [tuple(turns[: depth + 1]) for depth in range(len(turns))]
        cache_hits = [cache[prefix] for prefix in prefixes if prefix in cache]
        token_counts = [len(text) for _, text in turns]
        cache = dict.fromkeys(prefixes, conv_id) | cache
        cache_stats = (
            len(cache_hits),
            cache_hits[-1] if cache_hits else None,
            sum(token_counts[: len(cache_hits)]),
        )
        expected.append(
            (conv_id, len(turns), sum(token_counts), cache[prefixes[-1]], *cache_stats)
        )

    steps_df = add_conflicting_columns(
        build_conversation_steps(
            create_df(spark, rows, CORPUS_SCHEMAS["conversations"])
        ),
        "node",
        "least",
    )
    assert to_multiset(compute_trie_paths(steps_df, lane_turns=2)) == to_multiset(
        expected
    )
    assert compute_trie_paths(steps_df.limit(0)).collect() == []
    *_, root_tokens_saved, _ = reference_trie(conversations)[0]
    assert sum(row[-1] for row in expected) == root_tokens_saved > 0


def test_with_last_turns_attaches_final_turn_of_each_prefix(spark):
    rng = random.Random(3)
    messages = [
        ("user", "hi"),
        ("use", "rhi"),
        ("assistant", "é" * 100_000),
        (None, None),
    ]
    rows = [
        (
            rng.choice([None, *range(-3, 20)]),
            rng.choice([None, 0, 1, 2]),
            *rng.choice(messages),
        )
        for _ in range(80)
    ]
    conversations = ordered_turns(rows)
    expected = [
        (n, depth, *turn)
        for n, turns in conversations.items()
        for depth, turn in enumerate(turns, 1)
    ]
    expected += [(-3, 0, None, None), expected[0]]
    turns_df = add_conflicting_columns(
        create_df(spark, rows, CORPUS_SCHEMAS["conversations"]), "digest", "name"
    )
    nodes_df = add_conflicting_columns(
        create_df(spark, [row[:2] for row in expected], "conv_id bigint, depth bigint"),
        "text",
        "row",
    )
    steps_df = build_conversation_steps(turns_df)

    result_df = with_last_turns(nodes_df, steps_df, turns_df)

    assert to_multiset(
        result_df, "conv_id", "depth", "role", "text", "row"
    ) == to_multiset([(*row, "extra") for row in expected])
    assert with_last_turns(nodes_df.limit(0), steps_df, turns_df).collect() == []


def test_shared_prefixes_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    assert to_multiset(queries.shared_prefixes(spark, sample_dir)) == to_multiset(
        reference_trie(ordered_turns(rows))
    )


def test_empty_input_produces_no_root_node(spark, tmp_path):
    assert queries.shared_prefixes(spark, write_corpus(tmp_path)).collect() == []


def test_deep_forest_contracts_in_logarithmic_passes_and_expands_to_subtree_sums(spark):
    rng = random.Random(1)
    parents = [None, None]
    depths = [0, 0]
    for node in range(2, 700):
        parents.append(
            node - 1
            if node < 250 or rng.random() < 0.7
            else rng.choice([0, rng.randrange(node)])
        )
        depths.append(depths[parents[-1]] + 1)
    rows = [
        (node, depths[node], parent, rng.randrange(-5, 100))
        for node, parent in enumerate(parents)
    ]
    subtree_sums = [row[-1] for row in rows]
    for node in reversed(range(2, len(rows))):
        subtree_sums[parents[node]] += subtree_sums[node]
    nodes_df = create_df(
        spark, rows, "id bigint, depth bigint, above bigint, amount bigint"
    )
    nodes_df = materialize(nodes_df.withColumn("node", generate_node_id(col("depth"))))

    passes = contract(
        nodes_df.join(
            nodes_df.selectExpr("id AS above", "node AS parent"), "above", "left"
        ),
        ["amount"],
    )

    assert len(passes) <= 2 * len(rows).bit_length() < max(depths) // 10
    assert {RAKED, SPLICED} <= {row.fate for row in passes[0].collect()}
    expanded_df = expand(passes, ["amount"]).join(nodes_df.select("node", "id"), "node")
    assert to_multiset(expanded_df, "id", "amount") == to_multiset(
        list(enumerate(subtree_sums))
    )
