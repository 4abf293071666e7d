"""Near-duplicate detection with min-max hashing (Ji et al., 2013), verifying every match on the full shingle sets.

Each permutation contributes two signature values: the minimum and the maximum of the set. Each matches between two
sets with probability equal to their Jaccard similarity, so a signature needs half as many permutations and its
estimate has slightly lower variance. Sets that match on a whole band share an LSH bucket. Identical sets are
deduplicated first.

Buckets are never expanded into all pairs. Members are compared with the bucket leader, which resolves a group of
near-duplicates of any size with a few comparisons per member. If the other members still span several components,
as happens with common boilerplate, they are re-bucketed by their rarest shingles (prefix filtering), of which any
two similar sets must share one. These finer buckets also get a leader, and only members that remain outside the
leader's component are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from quayside.llm.blocks import (
    block_udf,
    items,
    offsets,
    records,
    run_starts,
    to_utf8_bytes,
    with_struct_fields,
)
from quayside.llm.components import EDGE_SCHEMA, find_connected_components
from quayside.llm.groups import SALTS, broadcast_if_small, with_group_totals
from quayside.llm.words import HASH_MULTIPLIER, WHITE_SPACE, split_words
from quayside.session import materialize
from quayside.sources.tables import empty_table

BLOCK_BYTES = 1 << 19
TILE_MEMBERS = 256
MAX_MISS_CHANCE = 1e-8


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing scheme with a Jaccard threshold of `percent` and two signature values per permutation.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words is one
    shingle, and a null or blank text has none. Unless `band_rows` is given, bands are as wide as `MAX_MISS_CHANCE`
    allows, so a lower threshold costs more comparisons but keeps the same bound on false negatives.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 120
    band_rows: int | None = None

    def __post_init__(self):
        if (
            min(self.shingle_words, self.permutations) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and the similarity must lie between 1 and 100 percent."
            )
        if self.band_rows is None:
            object.__setattr__(self, "band_rows", self._widest_safe_band())
        if self.band_rows < 1 or self.permutations % self.band_rows:
            raise ValueError(
                "The permutations must fill whole bands, so that no band uses one of them twice."
            )

    def miss_chance(self) -> float:
        """Return the probability that two sets exactly at the threshold share no band (about 5e-9 by default)."""
        return (1 - (self.percent / 100) ** self.band_rows) ** (
            2 * self.permutations // self.band_rows
        )

    def _widest_safe_band(self) -> int:
        for rows in range(self.permutations, 0, -1):
            if (
                self.permutations % rows == 0
                and replace(self, band_rows=rows).miss_chance() <= MAX_MISS_CHANCE
            ):
                return rows
        raise ValueError(
            f"{self.permutations} permutations are too few to find the links at {self.percent} percent."
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = split_words(items(texts), WHITE_SPACE)
        text_idx, starts, lengths = words.runs(self.shingle_words)
        hashes = words.hashes(starts, lengths).view(np.int64)
        bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(bounds))
        sets = [values[run_starts(values)] for values in sorted_hashes]
        return pa.ListArray.from_arrays(
            offsets(list(map(len, sets))).astype(np.int32), np.concatenate(sets)
        )

    def signatures(self, sets: pa.ListArray) -> np.ndarray:
        """Return each set's per-permutation minima followed by its maxima, or zeros for an empty set."""
        sizes = sets.value_lengths().to_numpy()
        values = sets.flatten().to_numpy().astype(np.uint32)
        starts = offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        extremes = np.zeros((2, self.permutations, len(sets)), np.uint32)
        for perm_idx in range(self.permutations):
            np.multiply(
                values,
                np.uint32(xxhash.xxh32_intdigest(b"", perm_idx) | 1),
                out=permuted,
            )
            extremes[0, perm_idx, sizes > 0] = np.minimum.reduceat(permuted, starts)
            extremes[1, perm_idx, sizes > 0] = np.maximum.reduceat(permuted, starts)
        return extremes.reshape(-1, len(sets)).T

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the `size`, 128-bit `digest` and per-band LSH buckets (`bands`) of each text's shingle set."""
        sets = self.hashed_sets(texts)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        values = sets.flatten().to_numpy()
        bands = self.signatures(sets).reshape(len(sets), -1, self.band_rows)
        buckets = np.arange(bands.shape[1], dtype=np.uint64) * HASH_MULTIPLIER
        for row in range(self.band_rows):
            buckets = ((buckets ^ buckets >> 32) + bands[:, :, row]) * HASH_MULTIPLIER
        return records(
            size=sizes,
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(values[start:end])
                    for start, end in pairwise(offsets(sizes))
                ]
            ),
            bands=pa.array(list(buckets.view(np.int64))),
        )


def find_minhash_groups(
    docs: DataFrame,
    scheme: MinMaxHash = MinMaxHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning each document's id, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the minimum id in the connected component. Texts are never truncated. A text without words has
    no shingles and matches nothing. Duplicate rows and ids are preserved, and all rows with their group's minimum id
    are `kept`. A row with a null id is matched like any other, but is kept only if all ids in its group are null.
    Other columns are ignored, and empty input returns no rows. There are no false positives, and a match is missed
    only with probability `scheme.miss_chance()`.
    """
    source = struct(col(doc_id).alias("id"), xxhash64(text).alias("text_hash")).alias(
        "source"
    )
    texts = docs.select(source, to_utf8_bytes(text).alias("text"))
    sketch_udf = block_udf(
        scheme.sketch, "size bigint, digest binary, bands array<bigint>", BLOCK_BYTES
    )
    salt = pmod(F.hash("node"), lit(SALTS))
    sketches = (
        with_struct_fields(texts, sketch_udf("text"))
        .drop("text")
        .withColumn("node", monotonically_increasing_id())
    )
    sketches = materialize(sketches).withColumn("salt", salt)

    agg_exprs = (
        F.min("node").alias("node"),
        F.min("source.id").alias("id"),
        collect_set("salt").alias("salts"),
    )
    distinct_sets = materialize(
        sketches.filter(col("size") > 0).groupBy("digest").agg(*agg_exprs)
    )
    roots = _cluster_similar_sets(
        sketches.join(distinct_sets, "node", "left_semi"), texts, scheme
    )
    labelled_sets = with_group_totals(
        _with_roots(distinct_sets, roots), "root", col("node"), least_id=F.min("id")
    )
    component_lookup = labelled_sets.select(
        "digest", explode("salts").alias("salt"), "least_id"
    )
    component_id = coalesce("least_id", "source.id")
    return sketches.join(component_lookup, ["digest", "salt"], "left").select(
        col("source.id").alias(doc_id),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("source.id")).alias("kept"),
    )


def drop_minhash_duplicates(
    docs: DataFrame,
    scheme: MinMaxHash = MinMaxHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the minimum id in each `find_minhash_groups` group.

    Null ids sort last, and ties on id are broken by text hash. Rows equal in both are deduplicated map-side, keeping
    an arbitrary one. Otherwise, all texts without words are retained. Empty input returns no rows.
    """
    dedup_key = struct(
        isnull(doc_id).alias("unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text"),
    )
    keyed_docs = docs.select(
        dedup_key.alias("identity"), col(text).alias("text"), struct("*").alias("row")
    )
    canonical_keys = (
        find_minhash_groups(keyed_docs, scheme, "identity")
        .filter("kept")
        .select("identity")
        .distinct()
    )
    numbered = keyed_docs.withColumn(
        "copy", row_number().over(Window.partitionBy("identity").orderBy("identity"))
    )
    return (
        numbered.filter(col("copy") == 1)
        .join(canonical_keys, "identity", "left_semi")
        .select("row.*")
    )


def _cluster_similar_sets(
    sets: DataFrame, all_texts: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    """Return the connected components of the similarity graph over distinct shingle sets.

    Each bucket member has a `node`, a `size` and a `reach`: the maximum size of a set that it could match through
    that bucket.
    """
    max_match_size = expr(f"100 * size div {scheme.percent}").alias("reach")
    banded = sets.select(
        "node", "size", max_match_size, explode("bands").alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    banded = materialize(
        banded.join(broadcast_if_small(shared_buckets), "bucket", "left_semi")
    )
    candidate_keys = broadcast_if_small(
        sets.join(banded.select("node").distinct(), "node").select("source", "node")
    )
    texts = materialize(
        all_texts.join(candidate_keys, "source").select("node", "text").distinct()
    )

    def merge_components(
        members: DataFrame, is_anchor: Column, roots: DataFrame
    ) -> DataFrame:
        edges = _confirmed(_generate_candidate_pairs(members, is_anchor), texts, scheme)
        return find_connected_components(edges.union(roots))

    roots, is_leader = empty_table(sets.sparkSession, "node bigint, root bigint"), expr(
        "node = leader.node"
    )
    members = _find_unresolved_members(banded, roots)
    roots = merge_components(members, is_leader, roots)
    if (
        members := _find_unresolved_members(members.filter(~is_leader), roots)
    ).isEmpty():
        return roots
    refined = _bucket_by_rare_shingles(
        texts.join(members.select("node", "size").distinct(), "node"), scheme
    )
    if (members := _find_unresolved_members(refined, roots)).isEmpty():
        return roots
    roots = merge_components(members, is_leader, roots)
    if (
        members := _find_unresolved_members(members.filter(~is_leader), roots)
    ).isEmpty():
        return roots
    return merge_components(members, col("root") != col("leader.root"), roots)


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members that could still connect components, with their `root` and their bucket's `leader` and `tiles`.

    The leader is the member with the largest `reach`. A member cannot match within a bucket if its `reach` is below
    the bucket's smallest set size or its `size` exceeds the leader's `reach`.
    """
    with_bucket_stats = with_group_totals(
        _with_roots(members.select("bucket", "node", "size", "reach"), roots),
        "bucket",
        col("node"),
        leader=F.max(struct("reach", "node", "root")),
        smallest=F.min("size"),
        is_mixed=F.min("root") < F.max("root"),
        tiles=ceil(count("*") / TILE_MEMBERS),
    )
    return materialize(
        with_bucket_stats.filter(
            "is_mixed AND smallest <= reach AND size <= leader.reach"
        )
    )


def _bucket_by_rare_shingles(texts: DataFrame, scheme: MinMaxHash) -> DataFrame:
    """Bucket each set by every shingle that could be the rarest it shares with a similar set (prefix filtering).

    The overlap is then at most the number of equally or more frequent shingles, which bounds the size of a match.
    A set with too many shingles unique to it gets no bucket, however common its other shingles are.
    """
    hashes = block_udf(scheme.hashed_sets, "array<bigint>", BLOCK_BYTES)("text").alias(
        "bucket"
    )
    shingles = materialize(texts.select("node", "size", hashes)).withColumn(
        "bucket", explode("bucket")
    )
    shared_shingles = shingles.groupBy("bucket").count().filter(col("count") > 1)
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "bucket"))
        .cast("bigint")
    )
    ranked = shingles.join(broadcast_if_small(shared_shingles), "bucket").withColumn(
        "overlap", max_overlap
    )
    max_match_size = expr(
        f"{100 + scheme.percent} * overlap div {scheme.percent} - size"
    )
    return materialize(
        ranked.filter(f"100 * overlap >= {scheme.percent} * size").withColumn(
            "reach", max_match_size
        )
    )


def _generate_candidate_pairs(members: DataFrame, is_anchor: Column) -> DataFrame:
    """Pair each anchor (`host`) with the size-compatible `node`s from other components in its buckets.

    Large buckets are split into tiles, with anchors replicated to each tile. Pairs are deduplicated across buckets.
    """
    member_cols = ("node", "size", "reach", "root")
    all_tiles = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    anchors = members.filter(is_anchor).select(
        "bucket", all_tiles, struct(*member_cols).alias("host")
    )
    candidates = members.select(
        "bucket",
        pmod(F.hash("node"), "tiles").alias("tile"),
        *member_cols,
        is_anchor.alias("leads"),
    )
    pairs = anchors.join(candidates, ["bucket", "tile"]).filter(
        "root <> host.root AND size <= host.reach AND host.size <= reach AND (NOT leads OR host.node < node)"
    )
    return pairs.groupBy(col("host.node").alias("host"), "node").agg(
        F.max("tile").alias("tile")
    )


def _confirmed(meetings: DataFrame, texts: DataFrame, scheme: MinMaxHash) -> DataFrame:
    """Filter candidate pairs by exact Jaccard similarity. Each task streams candidates against one anchor at a time."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_shingles = set()
        for batch in batches:
            is_match = []
            for node, anchor, text in zip(*map(items, batch.columns)):
                shingles = scheme.shingles(text)
                anchor_shingles = shingles if node == anchor else anchor_shingles
                overlap = len(shingles & anchor_shingles)
                is_match.append(
                    node != anchor
                    and 100 * overlap
                    >= scheme.percent * (len(shingles) + len(anchor_shingles) - overlap)
                )
            yield batch.drop_columns("text").filter(is_match).rename_columns(
                ["node", "other"]
            )

    pair_texts = (
        meetings.withColumn("node", explode(array("host", "node")))
        .distinct()
        .join(texts, "node")
    )
    sorted_texts = pair_texts.repartition("host", "tile").sortWithinPartitions(
        "host", "tile", col("node") != col("host")
    )
    return sorted_texts.select("node", "host", "text").mapInArrow(
        verify_pairs, EDGE_SCHEMA
    )
