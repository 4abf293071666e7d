"""Byte-balanced sharding that clusters documents by metadata, using a k-d tree built with DataFrame functions only.

Each leaf is a shard. All nodes of a level are split at once, along their widest dimension, at the byte-weighted
median. Medians are exact, found by iteratively refining histograms with map-side aggregation. Texts are read
once; the tree is built from a narrow projection.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    explode,
    floor,
    from_json,
    isnotnull,
    isnull,
    lit,
    log1p,
    octet_length,
    pmod,
    shiftleft,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from quayside.llm.groups import with_group_totals, with_row_numbers
from quayside.session import materialize

RECORD_OVERHEAD = 8
TARGET_BYTES = 1 << 30
# How far a split may deviate from its target to keep identical texts together, as a fraction of the shard size.
GROUP_SLACK = 0.125
# Bit layout of a position along a dimension, from high to low: coordinate, text hash, row hash.
COORDINATE_BITS, TEXT_BITS, ROW_BITS = 12, 26, 24
HISTOGRAM_BARS, MIN_BARS_PER_NODE = 1 << 14, 8
LANE_ROWS, MIN_LANES = 1 << 20, 64
SLOTS_PER_CHUNK = 1 << 14


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_slack: float = GROUP_SLACK,
) -> DataFrame:
    """Return each document's id, `size`, `text_crc32`, `row_hash`, `shard` and consecutive `slot` within the shard.

    If `n_shards` is not given, it is chosen so that each shard holds about `target_bytes`. `size` is the text's
    UTF-8 length plus 8 bytes, so 8 for null or empty text. A node covering an odd number of shards is split in
    proportion to the shards on each side. With fewer documents than shards, some shards stay empty.

    Identical texts are treated as one point, and a split that falls inside such a group snaps to its nearer
    boundary. The group is split, at the nearest document boundary, only if it exceeds the target shard size or
    if snapping would move the split by more than `group_slack` times that size. By default, groups of up to a
    quarter of a shard are therefore never split.

    Numeric dimensions are log-scaled, other types are hashed, and nulls sort first. Ties are broken by hashes,
    so the result is independent of input partitioning. Duplicate rows and rows with null ids each get their own
    slot. Other columns are ignored, and empty input returns no rows.
    """
    rows = materialize(
        docs.select(
            col(id_col).alias("id"),
            (
                coalesce(octet_length(text_col), lit(0)).cast("bigint")
                + RECORD_OVERHEAD
            ).alias("size"),
            coalesce(crc32(text_col), lit(0)).alias("text_crc32"),
            xxhash64(text_col).alias("text_hash"),
            _row_hash(dimensions, id_col, text_col).alias("row_hash"),
            array(_numeric_dimensions(docs, dimensions)).alias("measures"),
        )
    )
    axes = range(max(1, len(dimensions)))
    bounds = [
        array([agg_func(col("measures")[axis]) for axis in axes])
        for agg_func in (F.min, F.max)
    ]
    n_rows, n_bytes, lows, highs = rows.agg(count("*"), F.sum("size"), *bounds).first()
    n_shards = (
        max(1, math.ceil((n_bytes or 0) / target_bytes))
        if n_shards is None
        else n_shards
    )
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")

    points = materialize(_points(rows, lows, highs)).withColumn("node", lit(0))
    nodes = [range(n_shards)]
    while any(len(shards) > 1 for shards in nodes):
        points = _split(points, nodes, axes, (n_bytes or 0) / n_shards, group_slack)
        nodes = [
            child
            for shards in nodes
            for child in (shards[: len(shards) // 2], shards[len(shards) // 2 :])
        ]
    assigned = points.withColumn(
        "shard", _lookup_by_node([shards.start for shards in nodes]).cast("int")
    )

    salt = pmod("draw", lit(max(MIN_LANES, n_rows // n_shards // LANE_ROWS)))
    numbered = with_row_numbers(
        materialize(assigned.drop("coordinates")), "slot", "shard", salt, ["draw"]
    )
    return numbered.select(
        col("id").alias(id_col), "size", "text_crc32", "row_hash", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    assignment: DataFrame,
    dimensions: Sequence[str],
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the id, text and dimensions of assigned documents to a new Parquet directory, partitioned by shard.

    Each file holds consecutive slots in order. Rows are range-partitioned, so many tasks can write a large shard.
    Duplicate rows are shuffled once per chunk of slots and exploded only in the task that writes them.
    """
    columns = list(dict.fromkeys([id_col, text_col, *dimensions]))
    doc_key = struct(
        col(id_col).alias("id"),
        _row_hash(dimensions, id_col, text_col).alias("row_hash"),
    )
    distinct_docs = docs.select(
        doc_key.alias("key"), struct(*columns).alias("row")
    ).distinct()
    assignment_key = struct(col(id_col).alias("id"), "row_hash").alias("key")
    chunk = floor(col("slot") / SLOTS_PER_CHUNK).alias("stretch")
    chunk_slots = assignment.groupBy(assignment_key, "shard", chunk).agg(
        collect_list("slot").alias("slots")
    )
    partitioned = chunk_slots.join(distinct_docs, "key").repartitionByRange(
        "shard", "stretch"
    )
    rows = partitioned.select("shard", explode("slots").alias("slot"), "row.*")
    rows.sortWithinPartitions("shard", "slot").write.parquet(path, partitionBy="shard")


def _row_hash(dimensions: Sequence[str], id_col: str, text_col: str) -> Column:
    return xxhash64(xxhash64(text_col), id_col, *dimensions, *map(isnull, dimensions))


def _numeric_dimensions(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Encode each dimension as a finite number or null. With no dimensions, return a single constant column."""

    def encode_dimension(name: str, is_numeric: bool) -> Column:
        if not is_numeric:
            return when(isnotnull(name), F.hash(name).cast("double"))
        value = col(name).cast("double")
        return when(F.abs(value) < math.inf, signum(value) * log1p(F.abs(value)))

    numeric_flags = (
        isinstance(field.dataType, NumericType)
        for field in docs.select(*dimensions).schema
    )
    return list(map(encode_dimension, dimensions, numeric_flags)) or [lit(0.0)]


def _points(
    rows: DataFrame, lows: list[float | None], highs: list[float | None]
) -> DataFrame:
    """Add a unique per-row hash (`draw`), per-text `coordinates` on a common integer scale, and a `tie_break`."""
    numbered = with_row_numbers(rows, "copy", "row_hash", spark_partition_id(), ["id"])
    hashed = numbered.withColumn("draw", xxhash64("row_hash", "copy"))
    n_steps = (1 << COORDINATE_BITS) - 2
    scaled = [
        floor(
            (F.min(col("measures")[axis]) - (low or 0.0))
            * (n_steps / (high - low) if high != low else 0.0)
        )
        + 1
        for axis, (low, high) in enumerate(zip(lows, highs))
    ]
    coordinates = array([coalesce(coordinate, lit(0)) for coordinate in scaled])
    grouped = with_group_totals(
        hashed, "text_hash", col("draw"), coordinates=coordinates
    )
    position_in_group = pmod("draw", lit(1 << ROW_BITS))
    tie_break = (
        shiftleft(pmod("text_hash", lit(1 << TEXT_BITS)), ROW_BITS) + position_in_group
    )
    return grouped.select(
        "id",
        "size",
        "text_crc32",
        "row_hash",
        "draw",
        "coordinates",
        tie_break.alias("tie_break"),
    )


def _lookup_by_node(values: Sequence[int]) -> Column:
    """Look up the value for each row's `node`. The list is a single literal in the query plan, whatever its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")[col("node")]


def _split(
    points: DataFrame, nodes: list[range], axes: range, shard_bytes: float, slack: float
) -> DataFrame:
    """Split each node `i` into children `2i` and `2i + 1`, which cover the lower and upper half of its shards."""
    width_exprs = [
        F.max(col("coordinates")[axis]) - F.min(col("coordinates")[axis])
        for axis in axes
    ]
    split_axes = [0] * len(nodes)
    split_targets = [0] * len(nodes)
    for node, node_bytes, *widths in (
        points.groupBy("node").agg(F.sum("size"), *width_exprs).collect()
    ):
        split_axes[node], split_targets[node] = widths.index(
            max(widths)
        ), node_bytes * (len(nodes[node]) // 2) // len(nodes[node])
    coordinate = col("coordinates")[_lookup_by_node(split_axes).cast("int")]
    positioned = points.withColumn(
        "position", shiftleft(coordinate, TEXT_BITS + ROW_BITS) + col("tie_break")
    )
    is_upper = col("position") >= _lookup_by_node(
        _find_weighted_split_points(positioned, split_targets, shard_bytes, slack)
    )
    return positioned.withColumn("node", 2 * col("node") + is_upper.cast("int")).drop(
        "position"
    )


def _find_weighted_split_points(
    points: DataFrame, split_targets: list[int], shard_bytes: float, slack: float
) -> list[int]:
    """Find, per node, the position with `split_targets[node]` bytes below it, subject to the rule for identical texts.

    Each pass builds a byte-weighted histogram over the unresolved ranges and narrows each to the bin containing
    its target. Bin widths are powers of two, so a group of identical texts never spans several bins until the
    range has narrowed to that group alone.
    """
    split_points = [0] * len(split_targets)
    remaining_bytes = list(split_targets)
    position = col("position")
    search_ranges = {
        node: (0, 1 << COORDINATE_BITS + TEXT_BITS + ROW_BITS)
        for node, target in enumerate(split_targets)
        if target
    }

    def is_single_group(low: int, high: int) -> bool:
        return low >> ROW_BITS == high >> ROW_BITS

    def get_bin_shift(low: int, high: int) -> int:
        n_bins = max(MIN_BARS_PER_NODE, HISTOGRAM_BARS // len(search_ranges))
        return max(
            ((high - low) // n_bins).bit_length(),
            0 if is_single_group(low, high) else ROW_BITS,
        )

    while search_ranges:
        lows, highs = zip(
            *(search_ranges.get(node, (0, -1)) for node in range(len(split_targets)))
        )
        bin_id = call_function(
            "shiftright",
            position,
            _lookup_by_node(list(map(get_bin_shift, lows, highs))).cast("int"),
        )
        # Filter with explode: a predicate would be pushed down through all earlier levels and duplicate their expressions.
        active_bin = explode(
            when(
                position.between(_lookup_by_node(lows), _lookup_by_node(highs)),
                array(bin_id),
            )
        )
        points_in_range = points.withColumn("bar", active_bin)
        bins = points_in_range.groupBy("node", "bar").agg(
            F.sum("size"), F.min(position), F.max(position)
        )
        for node, histogram in groupby(sorted(bins.collect()), attrgetter("node")):
            for _, _, bin_bytes, low, high in histogram:
                if remaining_bytes[node] < bin_bytes:
                    break
                remaining_bytes[node] -= bin_bytes
            deviation = min(remaining_bytes[node], bin_bytes - remaining_bytes[node])
            is_whole_group = is_single_group(low, high) and not is_single_group(
                *search_ranges[node]
            )
            search_ranges[node], split_points[node] = (low, high), (
                low if deviation == remaining_bytes[node] else high + 1
            )
            if (
                low == high
                or is_whole_group
                and bin_bytes <= shard_bytes
                and deviation <= slack * shard_bytes
            ):
                del search_ranges[node]
    return split_points
