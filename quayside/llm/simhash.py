"""SimHash near-duplicate detection, using deletion-variant signatures for an exact Hamming distance search.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in at most
one bit. They therefore share a variant of that segment with one wildcard bit, and an equi-join on variants finds
every matching pair. Only ids and fingerprints are shuffled, and fingerprints are deduplicated before any join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    from_json,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from quayside.llm.blocks import block_udf, items, offsets, to_utf8_bytes
from quayside.llm.components import find_connected_components
from quayside.llm.groups import SALTS, with_group_totals
from quayside.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 1024
MAX_RANDOM_COLLISIONS = 32
MAX_BROADCAST_ROWS = 500_000


def fingerprint(text_col: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, counting duplicates. Text with fewer than `shingle_words` words forms a single
    shingle; null or blank text has fingerprint 0.
    """
    return block_udf(
        partial(_compute_fingerprints, width=shingle_words),
        "bigint",
        block_size=1 << 19,
    )(to_utf8_bytes(text_col))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    tokenized = [text.lower().split() for text in items(texts)]
    shingles = (
        zip(*(words[shift:] for shift in range(min(width, len(words)))))
        for words in tokenized
    )
    hash_iter = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, chain.from_iterable(shingles)),
        repeat(HASH_SEED),
    )
    counts = np.array(
        [min(len(words), max(1, len(words) - width + 1)) for words in tokenized]
    )
    hashes = np.fromiter(hash_iter, np.uint64, counts.sum())
    starts = offsets(counts)[:-1][counts > 0]
    fingerprints = np.zeros(len(tokenized), np.uint64)
    for bit in range(FINGERPRINT_BITS):
        majority = 2 * np.add.reduceat(hashes >> bit & 1, starts) > counts[counts > 0]
        fingerprints[counts > 0] |= majority.astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _split_bits(bits: Sequence[int], n_parts: int) -> list[Sequence[int]]:
    return [
        bits[part * len(bits) // n_parts : (part + 1) * len(bits) // n_parts]
        for part in range(n_parts)
    ]


def _to_bitmask(bits: Sequence[int]) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _segments(
    max_distance: int, n_fingerprints: int, max_chance_matches: float
) -> Column:
    """Build each segment's `mask` and `wildcards`: one wildcard per bit, plus 0 for an exact match.

    When there are enough fingerprints for segments to collide by chance, each segment is repeated k + 1 times,
    each copy extended with a different part of the remaining bits. Every matching pair agrees on at least one
    of those parts, so no match is lost.
    """
    segments = []
    for bits in _split_bits(range(FINGERPRINT_BITS), max_distance // 2 + 1):
        is_collision_prone = (
            n_fingerprints > max_chance_matches * 2 ** len(bits)
            and len(bits) < FINGERPRINT_BITS
        )
        extensions = (
            _split_bits(
                [bit for bit in range(FINGERPRINT_BITS) if bit not in bits],
                max_distance + 1,
            )
            if is_collision_prone
            else [[]]
        )
        wildcards = [0, *(_to_bitmask([bit]) for bit in bits)]
        segments += [
            {"mask": _to_bitmask([*bits, *extension]), "wildcards": wildcards}
            for extension in extensions
        ]
    return from_json(
        lit(json.dumps(segments)), "array<struct<mask bigint, wildcards array<bigint>>>"
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
    max_chance_matches: float = MAX_RANDOM_COLLISIONS,
) -> DataFrame:
    """Return all (node, other) pairs of distinct fingerprints within Hamming distance `max_distance`.

    A pair may appear more than once. The wildcard bit is 0 on the left side of the join and 1 on the right, so
    identical segments match once rather than once per variant. To limit skew, a signature shared by more than
    `tile_rows` fingerprints is joined in square tiles.
    """
    value = col("value")
    wildcard = col("wildcard")
    n_tiles = col("tiles")
    layout = _segments(max_distance, fingerprints.count(), max_chance_matches)
    segments = fingerprints.select(
        "fingerprint", posexplode(layout["mask"]).alias("segment", "mask")
    )
    segments = segments.withColumn("value", col("fingerprint").bitwiseAND(col("mask")))

    def explode_variants(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "wildcard", explode(layout["wildcards"][col("segment")])
        )
        return exploded.withColumn(
            "signature", xxhash64("segment", wildcard, value.bitwiseOR(wildcard))
        )

    tile_counts = segments.groupBy("segment", "value").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    hot_keys = materialize(
        explode_variants(tile_counts.filter(n_tiles > 1))
        .groupBy("signature")
        .agg(F.max(n_tiles).alias("tiles"))
    )
    hot_keys = (
        broadcast(hot_keys) if hot_keys.count() <= MAX_BROADCAST_ROWS else hot_keys
    )
    tiled = (
        explode_variants(segments)
        .join(hot_keys, "signature", "left")
        .withColumn("tiles", coalesce(n_tiles, lit(1)))
        .withColumn("own", pmod(F.hash("fingerprint"), n_tiles))
        .withColumn("facing", explode(sequence(lit(0), n_tiles - 1)))
    )
    left = tiled.filter(value.bitwiseAND(wildcard) == 0).select(
        xxhash64("signature", "own", "facing").alias("key"),
        col("fingerprint").alias("node"),
    )
    right = tiled.filter(value.bitwiseAND(wildcard) == wildcard).select(
        xxhash64("signature", "facing", "own").alias("key"),
        col("fingerprint").alias("other"),
    )
    distance = bit_count(col("node").bitwiseXOR(col("other")))
    return (
        left.hint("merge")
        .join(right, "key")
        .filter(distance.between(1, max_distance))
        .select("node", "other")
    )


def _with_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the minimum fingerprint in the connected component, to each distinct `fingerprint`."""
    fingerprints = materialize(fingerprints)
    roots = find_connected_components(
        find_similar_fingerprint_pairs(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows and ids are preserved.
    Rows with null ids are matched too; `component_id` is null only if every id in the group is null. Other
    columns are ignored, and empty input returns no rows.
    """
    rows = docs.select(
        col(id_col).alias("id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    rows = materialize(
        rows.withColumn("salt", pmod(F.hash(monotonically_increasing_id()), lit(SALTS)))
    )
    fingerprints = rows.groupBy("fingerprint").agg(
        F.min("id").alias("id"), collect_set("salt").alias("salts")
    )
    components = with_group_totals(
        _with_roots(fingerprints, max_distance),
        "root",
        col("fingerprint"),
        component_id=F.min("id"),
    )
    salted_components = components.select(
        "fingerprint", "component_id", explode("salts").alias("salt")
    )
    return rows.join(salted_components, ["fingerprint", "salt"]).select(
        col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, per group as defined by `find_near_duplicate_groups`.

    All columns are preserved. Null ids sort last, and ties on id are broken by a hash of the text. Among rows
    equal on both, an arbitrary one is kept; they are deduplicated map-side, before the only shuffle of the texts.
    """
    row_key = struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text"),
    )
    rows = docs.select(
        row_key.alias("identity"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    min_key = F.min("identity").alias("identity")
    canonical_keys = (
        _with_roots(rows.groupBy("fingerprint").agg(min_key), max_distance)
        .groupBy("root")
        .agg(min_key)
    )
    numbered = docs.select(
        row_key.alias("identity"), struct("*").alias("row")
    ).withColumn(
        "copy", row_number().over(Window.partitionBy("identity").orderBy("identity"))
    )
    return (
        numbered.filter(col("copy") == 1)
        .join(canonical_keys, "identity", "left_semi")
        .select("row.*")
    )
