"""Build a trie of conversation prefixes and compute how many tokens a prefix cache would save on each branch.

Turns are hashed map-side. A prefix is keyed by its depth and a 128-bit hash: the XOR of the hashes of its
(turn, depth) pairs. Because this is a running aggregate, a long conversation can be split into buckets and processed
by many tasks, and identical prefixes are merged map-side. Subtree totals are computed by tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    expr,
    floor,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from quayside.llm.blocks import items
from quayside.llm.contraction import generate_node_id, compute_subtree_totals
from quayside.llm.groups import (
    broadcast_if_small,
    with_group_totals,
    salted_lookup_join,
    with_row_numbers,
)
from quayside.session import materialize

TURNS_PER_BUCKET = 1 << 16
HASH_FIELDS = ("high", "low")
NODE_KEY = ("depth", *HASH_FIELDS)
# Ids of conversations ending at a node are collected in chunks of up to 2^8, to keep each batch within a few megabytes.
CHUNK_BITS = 8


def build_conversation_steps(
    turns: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to `conv_id`, 1-based `depth`, `digest` of role and text, and `tokens`.

    The token count defaults to the text's length in code points. Rows are ordered by turn, nulls first, then by role
    and text; each duplicate row is a separate step. A null role or text is treated as empty, texts are never
    truncated, and rows with a null `conv_id` form one conversation. Other columns are ignored. Text is shuffled only
    when needed to break a tie, and the sort is range-partitioned, so no conversation has to fit in one task.
    """
    role, text, digest = _turn_columns()
    turn_key = struct("conv_id", "turn").alias("place")
    duplicate_keys = broadcast_if_small(
        turns.groupBy(turn_key).count().filter(col("count") > 1)
    )
    rows = turns.select(
        turn_key,
        struct(role, text).alias("tie_break"),
        digest.alias("digest"),
        coalesce(length(text) if tokens is None else tokens, lit(0))
        .cast("bigint")
        .alias("tokens"),
    )
    tie_break = when(col("count").isNotNull(), col("tie_break"))
    pruned = (
        rows.join(duplicate_keys, "place", "left")
        .withColumn("tie_break", tie_break)
        .drop("count")
    )
    sort_cols = ["place", "tie_break", "copy"]
    partitioned = materialize(
        pruned.withColumn("copy", monotonically_increasing_id())
    ).repartitionByRange(*sort_cols)
    with_partition_ids = materialize(
        partitioned.withColumns(
            {"range": spark_partition_id(), "member": struct("place.conv_id")}
        )
    )
    numbered = with_row_numbers(
        with_partition_ids, "depth", "member", col("range"), sort_cols
    )
    return numbered.select(
        "member.conv_id", (col("depth") + 1).alias("depth"), "digest", "tokens"
    )


def build_prefix_trie(
    steps: DataFrame,
    conversations: DataFrame | None = None,
    lane_turns: int = TURNS_PER_BUCKET,
) -> DataFrame:
    """Return one row per distinct prefix in the output of `build_conversation_steps`, including the empty root.

    A node's members are the conversations that start with its prefix, and its subtree includes the node itself:

        conv_id, depth   minimum member id and number of turns, which together identify the node
        parent_conv_id   minimum member id of the parent; null for the root
        n_convs          number of members
        n_children       number of children
        n_leaves         number of leaves in the subtree
        saved_tokens     sum of (n_convs - 1) * tokens over the subtree
        ends_sha256      digest of the sorted, comma-separated ids of the members that end at this node

    `conversations` may supply the `conv_id`s of additional conversations with no turns, which end at the root. Ids
    must be integers. The conversation with a null id counts as a member, but never identifies a node and is excluded
    from `ends_sha256`. If there are no conversations, the result is empty and has no root.
    """
    prefixes = materialize(
        _compute_prefixes(
            steps.select("conv_id", "depth", "digest", "tokens"), lane_turns
        )
    )
    conv_ids = prefixes.filter("node.depth = 1").select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id")).distinct()
    root_prefixes = conv_ids.withColumns(
        {"node": _node_struct(*(lit(0) for _ in NODE_KEY)), "tokens": lit(0)}
    )
    nodes = _merge_prefixes(
        prefixes.unionByName(root_prefixes, allowMissingColumns=True)
    )

    node_metrics = {
        "n_leaves": (col("n_children") == 0).cast("bigint"),
        "saved_tokens": expr("(n_convs - 1) * tokens"),
    }
    trie = nodes.join(
        compute_subtree_totals(nodes.withColumns(node_metrics), list(node_metrics)),
        "node",
    )
    ends_sha256 = coalesce(lower(F.hex("ends")), sha2(lit(""), 256)).alias(
        "ends_sha256"
    )
    return trie.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *node_metrics,
        ends_sha256,
    )


def compute_trie_paths(
    steps: DataFrame, lane_turns: int = TURNS_PER_BUCKET
) -> DataFrame:
    """Return each conversation's terminal node in the `build_prefix_trie` output and its prefix cache savings.

        conv_id, n_turns, n_tokens
        end_conv_id      with `n_turns`, identifies the terminal node
        cached_turns     length of the longest prefix shared with a conversation that has a smaller id
        cached_from      minimum id of the conversations with that prefix; null if there is none
        cached_tokens    tokens in that prefix; the sum over all rows equals the root's `saved_tokens`

    `steps` is the output of `build_conversation_steps`. The conversation with a null id sorts last. Other columns
    are ignored, and empty input returns no rows.
    """
    prefixes = materialize(
        _compute_prefixes(
            steps.select("conv_id", "depth", "digest", "tokens"), lane_turns
        )
    )
    with_min_ids = with_group_totals(
        prefixes.drop("parent"), "node", col("conv_id"), least=F.min("conv_id")
    )
    is_cached = ~col("least").eqNullSafe(col("conv_id"))
    node_key = struct("node.depth", "least")
    return with_min_ids.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        F.sum("tokens").alias("n_tokens"),
        F.max(node_key)["least"].alias("end_conv_id"),
        count_if(is_cached).alias("cached_turns"),
        F.max(when(is_cached, node_key))["least"].alias("cached_from"),
        F.sum(when(is_cached, col("tokens")).otherwise(0)).alias("cached_tokens"),
    )


def with_last_turns(nodes: DataFrame, steps: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn to rows from `build_prefix_trie`, for readability.

    `steps` and `turns` are the inputs the trie was built from. Both columns are null for the root, and empty where
    the turn's value is null. Existing `role` and `text` columns are replaced; other columns and duplicate rows are
    preserved. Empty input returns no rows. Texts are never truncated, and when `nodes` is small, only the matching
    texts are shuffled.
    """
    node_key, (role, text, digest) = (
        struct("conv_id", "depth").alias("name"),
        _turn_columns(),
    )
    keyed_nodes = nodes.drop("role", "text").select(node_key, struct("*").alias("row"))
    with_digests = materialize(
        keyed_nodes.join(steps.select(node_key, "digest"), "name", "left")
    )
    required_digests = broadcast_if_small(with_digests.select("digest").distinct())
    turn_texts = turns.select(
        digest.alias("digest"), role.alias("role"), text.alias("text")
    )
    text_lookup = turn_texts.join(required_digests, "digest", "left_semi").distinct()
    return salted_lookup_join(with_digests, text_lookup, "digest", col("name")).select(
        "row.*", "role", "text"
    )


def _turn_columns() -> tuple[Column, Column, Column]:
    """Return column expressions for a turn's role, its text and their combined SHA-256 digest."""
    role, text = (coalesce(col(name), lit("")) for name in ("role", "text"))
    return (
        role,
        text,
        unhex(sha2(concat_ws(":", octet_length(role).cast("string"), role, text), 256)),
    )


def _merge_prefixes(prefixes: DataFrame) -> DataFrame:
    """Aggregate identical prefixes into nodes, without subtree totals. `node` and `parent` become 64-bit ids."""
    grouped = prefixes.groupBy("node", "parent", "tokens")
    nodes = grouped.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
    nodes = materialize(nodes.withColumn("id", generate_node_id(col("node.depth"))))
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    parents = nodes.select(
        col("node").alias("parent"), struct("id", "conv_id").alias("above")
    )
    with_parents = salted_lookup_join(nodes, parents, "parent", col("id"))
    enriched = with_parents.join(child_counts, "node", "left").join(
        _end_digests(prefixes), "node", "left"
    )
    column_mapping = {
        "depth": "node.depth",
        "node": "id",
        "parent": "above.id",
        "parent_conv_id": "above.conv_id",
    }
    renamed = enriched.withColumns(
        {name: col(source) for name, source in column_mapping.items()}
    ).drop("id", "above")
    return materialize(renamed.fillna({"n_children": 0}))


def _node_struct(*fields: Column) -> Column:
    return struct(
        *(field.cast("bigint").alias(name) for field, name in zip(fields, NODE_KEY))
    )


def _compute_prefixes(steps: DataFrame, lane_turns: int) -> DataFrame:
    """Compute the key of the prefix ending at each step (`node`) and of the preceding prefix (`parent`)."""
    step_hash = sha2(concat("digest", col("depth").cast("string").cast("binary")), 256)
    hash_cols = {
        field: conv(step_hash.substr(1 + 16 * i, 16), 16, -10).cast("bigint")
        for i, field in enumerate(HASH_FIELDS)
    }
    bucket_cols = {
        "member": struct("conv_id"),
        "lane": floor(col("depth") / lane_turns),
    }
    bucketed = materialize(steps.withColumns(hash_cols).drop("digest")).withColumns(
        bucket_cols
    )

    preceding_window = (
        Window.partitionBy("member")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_xors = (
        bit_xor(bit_xor(field)).over(preceding_window).alias(f"{field}_before")
        for field in HASH_FIELDS
    )
    with_preceding = bucketed.join(
        bucketed.groupBy("member", "lane").agg(*preceding_xors).fillna(0),
        ["member", "lane"],
    )

    running_window = (
        Window.partitionBy("member", "lane")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_xors = (
        bit_xor(field).over(running_window).bitwiseXOR(col(f"{field}_before"))
        for field in HASH_FIELDS
    )
    prefixes = with_preceding.withColumn(
        "node", _node_struct(col("depth"), *running_xors)
    )
    parent = _node_struct(
        col("depth") - 1,
        *(col("node")[field].bitwiseXOR(col(field)) for field in HASH_FIELDS),
    )
    return prefixes.select("conv_id", "node", parent.alias("parent"), "tokens")


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """Compute `ends` for each terminal node: the digest of the ids of the conversations that end there.

    Ids are sorted and serialised in small chunks across many tasks. SHA-256 is sequential, so each node's chunks are
    then streamed through a single hasher and are never all in memory at once.
    """
    terminal_nodes = (
        prefixes.filter(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.max("node").alias("node"))
    )
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = terminal_nodes.groupBy(
        "node", shiftright("conv_id", CHUNK_BITS).alias("stretch")
    ).agg(ids.alias("ids"))
    sorted_chunks = (
        chunks.repartition("node")
        .sortWithinPartitions("node", "stretch")
        .select("node.*", "ids")
    )
    digests = sorted_chunks.mapInArrow(
        _digest_chunks, "depth bigint, high bigint, low bigint, ends binary"
    )
    return digests.select(struct(*NODE_KEY).alias("node"), "ends")


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple]) -> bytes:
        hasher = hashlib.sha256(next(chunks)[-1])
        for *_, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.digest()

    rows = (row for batch in batches for row in zip(*map(items, batch.columns)))
    node_digests = (
        (*node, compute_digest(chunks))
        for node, chunks in groupby(rows, itemgetter(0, 1, 2))
    )
    for results in batched(node_digests, 10_000):
        yield pa.record_batch(list(map(pa.array, zip(*results))), [*NODE_KEY, "ends"])
