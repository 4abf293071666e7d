"""Render conversations as training text, with a loss mask aligned to the tokens by byte offset.

Spark escapes and renders the turns and computes their byte spans with a running sum. Each rendered conversation is
tokenised once, and the mask is built by binary-searching each token's span among the sorted turn spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.blocks import (
    block_udf,
    items,
    lists,
    offsets,
    records,
    to_utf8_bytes,
    with_struct_fields,
)
from quayside.llm.bpe import BLOCK_BYTES, Vocabulary

AUDIT_FIELDS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit each role's turns. Unlisted roles are rendered by name, delimited by `others`.

    A control string inside a text is escaped by inserting a backslash after its first character, even if there are
    backslashes there already. Escaping is reversible and leaves all other text unchanged.
    """

    roles: Mapping[str, tuple[str, str]]
    others: tuple[str, str, str]

    def __post_init__(self):
        controls = self.controls()
        reserved_chars = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "A control string needs a first character that is found nowhere else in any of them."
            )
        if any(
            control != prefix and control.startswith(prefix)
            for control in controls
            for prefix in controls
        ):
            raise ValueError("No control string may begin with another.")
        if len(
            {self.others[0], *(opening for opening, _ in self.roles.values())}
        ) <= len(self.roles):
            raise ValueError("Each role needs an opening of its own.")

    def controls(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(
                [
                    *(control for pair in self.roles.values() for control in pair),
                    *self.others,
                ]
            )
        )

    def _control_starts(self) -> str:
        """Build a regex matching the first character of any control string, escaped or not."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self.controls()
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_starts(), r"$1\\")

    def split(self, rendered: str) -> list[str]:
        """Split a rendered conversation into alternating unescaped texts and control strings."""
        segments = re.split(f"({'|'.join(map(re.escape, self.controls()))})", rendered)
        segments[::2] = map(
            partial(re.compile(self._control_starts() + r"\\").sub, r"\1"),
            segments[::2],
        )
        return segments

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one (role, text) pair per turn."""
        role_by_opening = {opening: role for role, (opening, _) in self.roles.items()}
        segments = self.split(rendered)
        turns = []
        for index in range(1, len(segments), 2):
            if segments[index] in role_by_opening:
                turns.append((role_by_opening[segments[index]], segments[index + 1]))
            elif segments[index] == self.others[0]:
                turns.append((segments[index + 1], segments[index + 3]))
        return turns

    def wrapping(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a turn with the given role."""
        opening = concat(lit(self.others[0]), self.escape(role), lit(self.others[1]))
        closing = lit(self.others[2])
        for name, (role_opening, role_closing) in self.roles.items():
            opening = when(role == name, role_opening).otherwise(opening)
            closing = when(role == name, role_closing).otherwise(closing)
        return opening, closing


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    others=("[ROLE]", "[TURN]", "[/TURN]"),
)


def render_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    learn_stop: bool = True,
    part_turns: int | None = None,
    part_bytes: int | None = None,
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as `conv_id`, `formatted` and `loss_spans`.

    Spans are UTF-8 byte ranges covering the texts of the `loss_roles`, plus their closing control strings if
    `learn_stop` is set. Rows are ordered by turn, nulls first, with ties broken by role and text; duplicate rows
    are all rendered. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Other columns are ignored.

    By default each conversation produces one row regardless of length, and empty input produces no rows. Two
    options split oversized conversations at turn boundaries and add a `part` column; concatenating the rows in
    `part` order gives the full text. `part_bytes` starts a new part after roughly that many bytes, but never
    between a prompt and its response. `part_turns` starts one at every multiple of that turn number, so multiple
    tasks can process one conversation in parallel.
    """
    role, text = (to_utf8_bytes(name).cast("string") for name in ("role", "text"))
    turn_bucket = _div_or_zero(greatest(col("turn").cast("bigint"), lit(0)), part_turns)
    bucketed_df = turns_df.select(
        "conv_id",
        "turn",
        turn_bucket.alias("stretch"),
        role.alias("role"),
        text.alias("text"),
    )
    opening, closing = template.wrapping(col("role"))
    partition_keys = ["conv_id", "stretch"] if part_turns else ["conv_id"]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_bytes = octet_length("rendered")
    is_loss_role = col("role").isin(*loss_roles)
    offsets_df = (
        bucketed_df.repartition(*partition_keys)
        .withColumn("rendered", concat(opening, template.escape(col("text")), closing))
        .withColumn("offset", F.sum(turn_bytes).over(running_window) - turn_bytes)
        .withColumn(
            "prompt_offset",
            F.max(when(is_loss_role, 0).otherwise(col("offset"))).over(running_window),
        )
        .withColumn("piece", _div_or_zero(col("prompt_offset"), part_bytes))
    )
    start = col("offset") + octet_length(opening)
    end = col("offset") + turn_bytes - (0 if learn_stop else octet_length(closing))
    loss_span = when(is_loss_role, struct(start.alias("start"), end.alias("end")))
    parts_df = offsets_df.groupBy("conv_id", "stretch", "piece").agg(
        F.min("offset").alias("origin"),
        sort_array(collect_list(struct("offset", "rendered"))).alias("turns"),
        sort_array(collect_list(loss_span)).alias("spans"),
    )

    def to_relative_span(span: Column) -> Column:
        return struct(
            *((span[bound] - col("origin")).alias(bound) for bound in ("start", "end"))
        )

    return parts_df.select(
        "conv_id",
        *(
            [struct("stretch", "piece").alias("part")]
            if part_turns or part_bytes
            else []
        ),
        array_join("turns.rendered", "").alias("formatted"),
        transform("spans", to_relative_span).alias("loss_spans"),
    )


def _div_or_zero(value: Column, divisor: int | None) -> Column:
    return (
        call_function("div", value, lit(divisor)) if divisor else lit(0).cast("bigint")
    )


def with_loss_mask(
    rendered_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
) -> DataFrame:
    """Add `token_ids` and `loss_mask`, which is true for each token that overlaps one of the `loss_spans`.

    The template's control strings must be special tokens so that no token crosses a turn boundary. Text is encoded
    without truncation, and null or empty text produces no tokens. Duplicate rows are preserved, existing columns
    with the output names are replaced, and empty input produces no rows.
    """
    if not set(template.controls()) <= set(vocabulary.specials):
        raise ValueError(
            "Load the vocabulary with the template's control strings as its specials."
        )
    encode_udf = block_udf(
        partial(_encode_with_loss_mask, vocabulary),
        "token_ids array<int>, loss_mask array<boolean>",
        BLOCK_BYTES,
    )
    return with_struct_fields(
        rendered_df, encode_udf(to_utf8_bytes("formatted"), "loss_spans")
    )


def _encode_with_loss_mask(
    vocabulary: Vocabulary, texts: pa.Array, spans: pa.ListArray
) -> pa.StructArray:
    ids = vocabulary.encode(texts)
    token_offsets = offsets(
        pc.binary_length(vocabulary.tokens).to_numpy()[ids.flatten().to_numpy()]
    )
    text_offsets = np.repeat(
        offsets(pc.binary_length(texts).to_numpy())[:-1],
        spans.value_lengths().fill_null(0),
    )
    starts, ends = (
        text_offsets + spans.flatten().field(bound).to_numpy()
        for bound in ("start", "end")
    )
    n_started = np.searchsorted(starts, token_offsets[1:], "left")
    n_ended = np.searchsorted(ends, token_offsets[:-1], "right")
    return records(
        token_ids=ids,
        loss_mask=pa.ListArray.from_arrays(ids.offsets, n_started > n_ended),
    )


def _decode_masked_tokens(
    vocabulary: Vocabulary, ids: pa.ListArray, masks: pa.ListArray
) -> pa.ListArray:
    """Decode each run of tokens with a true mask to bytes, per row. Assumes no row's mask starts with true."""
    mask = masks.flatten().to_numpy(zero_copy_only=False)
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    runs = pa.ListArray.from_arrays(
        offsets(ends - starts).astype(np.int32), ids.flatten().filter(mask)
    )
    row_indices = (
        np.searchsorted(offsets(ids.value_lengths().to_numpy()), starts, "right") - 1
    )
    return lists(row_indices, vocabulary.decode(runs), len(ids))


def audit_conversations(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
) -> DataFrame:
    """Summarise the output of `with_loss_mask` as one row per conversation, for reconciliation with the source.

    `turns_sha256` hashes the role and text of each turn parsed from the rendered text, each followed by a line feed.
    `loss_chars` and `loss_sha256` describe the unescaped text decoded from the tokens selected by the loss mask.
    Parts are hashed incrementally in order, so a conversation does not need to fit in memory.
    """

    def audit_conversation(parts: Iterator[tuple]) -> tuple:
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for _, formatted, runs in parts:
            turns = template.parse(formatted)
            loss_text = "".join(
                text for run in runs for text in template.split(run.decode())[::2]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_batches = (
            zip(ids.to_pylist(), items(texts), items(runs))
            for ids, texts, runs in (b.columns for b in batches)
        )
        conversations = groupby(
            (row for batch in row_batches for row in batch), itemgetter(0)
        )
        for results in batched(
            ((conv_id, *audit_conversation(parts)) for conv_id, parts in conversations),
            1024,
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(results, pa.struct(to_arrow_schema(schema)))
            )

    schema = StructType(
        [
            *encoded_df.select("conv_id").schema.toNullable(),
            *StructType.fromDDL(AUDIT_FIELDS),
        ]
    )
    decoded_runs = block_udf(
        partial(_decode_masked_tokens, vocabulary), "array<binary>"
    )("token_ids", "loss_mask")
    parts_df = encoded_df.withColumn("runs", decoded_runs)
    if "part" in parts_df.columns:
        parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        )
    return parts_df.select("conv_id", "formatted", "runs").mapInArrow(
        audit_partition, schema
    )
