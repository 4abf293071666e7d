"""Test that chat formatting round-trips and the loss mask covers only assistant turns. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from quayside.llm.bpe import Vocabulary
from quayside.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    audit_conversations,
    render_conversations,
    with_loss_mask,
)
from tests.llm.support import (
    CORPUS_SCHEMAS,
    physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_df

FRAGMENTS = [
    *INSTRUCTION_TEMPLATE.controls(),
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "<\\/s>",
    " ",
    "\n",
    "é🙂",
    "$1",
    "a",
]


def turns(spark, rows):
    return create_df(spark, rows, CORPUS_SCHEMAS["conversations"])


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", "tool", "[TURN]", "", None]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -1, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in (
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(400)
        )
    ]
    single_turns = [
        (50, 0, "assistant", None),
        (51, 0, "user", "alone"),
        (52, 0, "assistant", generate_text(1, 30_000)),
    ]
    return rows + rows[:20] + single_turns


def expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected audit result for each conversation from the raw input rows."""
    conversations, results = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        results.append(
            (conv_id, len(messages), full_digest, len(loss_text), loss_digest)
        )
    return results


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(
        queries.get_rank_file_path(), INSTRUCTION_TEMPLATE.controls()
    )


@pytest.mark.parametrize(
    "options", [{"learn_stop": False}, {"part_turns": 3, "part_bytes": 40}]
)
def test_edge_case_conversations_round_trip(spark, vocabulary, options):
    turns_df = add_conflicting_columns(
        turns(spark, make_edge_case_rows()), "offset", "rendered", "part", "stretch"
    ).repartition(4)
    audit_df = audit_conversations(
        with_loss_mask(render_conversations(turns_df, **options), vocabulary),
        vocabulary,
    )
    assert to_multiset(audit_df.drop("formatted_chars")) == to_multiset(
        expected_digests(make_edge_case_rows())
    )


@pytest.mark.parametrize(
    "learn_stop, learned", [(True, b"no <\\/s> </s>"), (False, b"no <\\/s> ")]
)
def test_control_tokens_appear_only_at_turn_boundaries(
    spark, vocabulary, learn_stop, learned
):
    turns_df = turns(
        spark, [(1, 1, "assistant", "no </s> "), (1, 0, "user", "[/INST]<s>yes")]
    )
    [row] = with_loss_mask(
        render_conversations(turns_df, learn_stop=learn_stop), vocabulary
    ).collect()
    tokens = vocabulary.tokens.take(row.token_ids).to_pylist()
    assert (
        row.formatted
        == r"[INST][\/INST]<\s>yes[/INST]<s>no <\/s> </s>"
        == b"".join(tokens).decode()
    )
    assert [
        token for token in tokens if token.decode() in vocabulary.specials
    ] == b"[INST] [/INST] <s> </s>".split()
    assert (
        b"".join(token for token, in_loss in zip(tokens, row.loss_mask) if in_loss)
        == learned
    )


def test_splits_large_conversation_into_bounded_rows(spark):
    turns_df = turns(
        spark, [(1, turn // 500, "user", "x" * 87) for turn in range(2_000)]
    )
    parts = sorted(
        render_conversations(turns_df, part_turns=2, part_bytes=5_000)
        .select("part", "formatted")
        .collect()
    )
    assert [len(part.formatted) for part in parts] == [5_000] * 40


def test_splits_conversation_only_when_requested(spark):
    turns_df = turns(
        spark,
        [
            (1, 4095 + n, ["user", "assistant"][n % 2], "x" * 1_500_000)
            for n in range(4)
        ],
    )
    assert [
        len(row.loss_spans) for row in render_conversations(turns_df).collect()
    ] == [2]
    parts = render_conversations(turns_df, part_bytes=100).collect()
    assert [(row.formatted[:6], len(row.loss_spans)) for row in parts] == [
        ("[INST]", 1)
    ] * 2


def test_null_formatted_text_has_no_tokens(spark, vocabulary):
    spans_type = "array<struct<start bigint, end bigint>>"
    nulls_df = spark.range(1).selectExpr(
        "NULL::string AS formatted",
        f"NULL::{spans_type} AS loss_spans",
        "id AS token_ids",
    )
    assert with_loss_mask(nulls_df, vocabulary).select(
        "token_ids", "loss_mask"
    ).collect() == [([], [])]


def test_chat_round_trip_handles_extra_columns_with_one_shuffle(
    spark, sample_dir, tmp_path
):
    table = extended = pq.read_table(f"{sample_dir}/conversations.parquet")
    for name in ("source", "formatted", "part", "place", "n_turns"):
        extended = extended.append_column(name, table["role"])
    pq.write_table(extended, tmp_path / "conversations.parquet")
    result_df = queries.chat_round_trip(spark, str(tmp_path))
    assert physical_plan(result_df).count("Exchange") == 1
    assert to_multiset(result_df.drop("formatted_chars")) == to_multiset(
        expected_digests(list(to_multiset(table).elements()))
    )


def test_empty_input_returns_no_conversations(spark, vocabulary):
    encoded_df = with_loss_mask(render_conversations(turns(spark, [])), vocabulary)
    assert audit_conversations(encoded_df, vocabulary).collect() == []


@pytest.mark.parametrize(
    "pair", [("<<a>", "<b>"), ("<a>", "<a>b"), ("[ROLE]", "<b>"), ("<", "[b]")]
)
def test_rejects_ambiguous_templates(pair):
    with pytest.raises(ValueError):
        ChatTemplate({"user": pair}, INSTRUCTION_TEMPLATE.others)
