"""Deterministic, size-limited sampling for model training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, xxhash64

FOLDS = 5
MAX_EXAMPLES = 20_000


def held_out(id_col: str = "doc_id") -> Column:
    """Return true for the 20% of ids in the evaluation holdout set. Null ids are never held out."""
    return (crc32(col(id_col).cast("string")) % FOLDS).eqNullSafe(0)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hashing their unique `key`, so the result is independent of partitioning.

    A map-side filter first keeps about twice that many rows, so the final sort and limit stay small at any input size.
    """
    modulus = max(1, df.count() // (2 * max_rows))
    sample_hash = xxhash64(lit("sample"), key)
    return (
        df.filter(sample_hash % modulus == 0).orderBy(sample_hash, key).limit(max_rows)
    )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    content: Column,
    id_col: str,
    max_examples: int,
) -> DataFrame:
    """Sample at most `max_examples` labelled documents as `example` (the id), `label` (0 or 1) and `content`.

    Null labels and labels with a null or unmatched id are ignored. Multiple labels for an id are resolved by majority
    vote, with ties going to 1. Documents that share an id are deduplicated by keeping the minimum `content` value.
    """
    contents = docs.select(col(id_col).alias("example"), content.alias("content"))
    majority_labels = (
        labels.select(
            col(id_col).alias("example"),
            (col(label_col).cast("int") > 0).cast("int").alias("label"),
        )
        .dropna()
        .groupBy("example")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
        .join(contents.select("example").distinct(), "example", "left_semi")
    )
    sampled_labels = broadcast(bounded_sample(majority_labels, "example", max_examples))
    return (
        contents.join(sampled_labels, "example")
        .groupBy("example", "label")
        .agg(F.min("content").alias("content"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))
