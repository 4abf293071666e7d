"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Each feature has a weight and a small vector of latent factors, and two features interact through the inner product of
their factors. The sum over all pairs is half of (square of the sum - sum of the squares), so scoring is linear in
text length (Rendle, 2010). Training is data-parallel: each task fits its own shard, and the parameters are averaged.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, pmod, struct
from pyspark.sql.types import NumericType

from quayside.llm.blocks import (
    block_udf,
    count_pairs,
    items,
    lists,
    offsets,
    records,
    to_utf8_bytes,
    with_computed_column,
)
from quayside.llm.training import MAX_EXAMPLES, sample_labelled_examples, sigmoid
from quayside.llm.words import WHITE_SPACE, TokenizedTexts, split_words
from quayside.session import materialize

# Byte classes whose fraction of a text is a feature: uppercase, digits, whitespace, newlines, punctuation, symbols.
BYTE_KINDS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITE_SPACE,
    b"\n",
    b".,;:?",
    string.punctuation.encode().translate(None, b".,;:?"),
)
N_STATISTICS = len(BYTE_KINDS) + 5
METADATA_BUCKETS, WORD_BUCKETS = 1 << 10, 1 << 15
N_FEATURES = N_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS
FEATURES_TYPE = "array<struct<feature int, value float>>"

EXAMPLES_PER_TASK = 2500
AVERAGINGS, STEPS, BATCH_EXAMPLES = 2, 120, 32
LEARNING_RATE, WEIGHT_DECAY = 0.2, 1e-4


def _compute_text_statistics(
    texts: list[bytes],
    words: TokenizedTexts,
    n_distinct: np.ndarray,
    count_norms: np.ndarray,
) -> np.ndarray:
    """Return one row of `N_STATISTICS` values per text. Ratios are smoothed to avoid extreme values on short texts."""
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = histograms.sum(axis=1)
    n_words = words.counts()
    text_idx = words.texts()
    n_adjacent_repeats = np.bincount(
        text_idx[1:][
            (words.ids[1:] == words.ids[:-1]) & (text_idx[1:] == text_idx[:-1])
        ],
        minlength=len(texts),
    )
    return np.column_stack(
        [
            *(
                histograms[:, list(byte_class)].sum(axis=1) / (n_bytes + 50)
                for byte_class in BYTE_KINDS
            ),
            np.log1p(n_words),
            np.log((n_bytes + 60) / (n_words + 10)),
            (n_words - n_distinct) / (n_words + 10),
            n_adjacent_repeats / (n_words + 10),
            count_norms / (n_words + 10),
        ]
    )


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> pa.ListArray:
    """Build sparse feature vectors: square roots of statistics, metadata buckets, L2-normalised hashed word counts."""
    texts, n = items(texts), len(texts)
    words = split_words(texts, WHITE_SPACE)
    buckets = (
        np.fromiter(map(zlib.crc32, items(words.vocabulary)), np.int64) % WORD_BUCKETS
    )
    text_idx, bucket, count = count_pairs(words.texts(), buckets[words.ids])
    n_distinct = np.bincount(text_idx, minlength=n)
    count_norms = np.sqrt(np.bincount(text_idx, count**2, n))
    metadata_buckets = metadata.flatten().to_numpy().reshape(n, -1)
    dense_features = np.hstack(
        [np.tile(np.arange(N_STATISTICS), (n, 1)), N_STATISTICS + metadata_buckets]
    )
    dense_values = np.hstack(
        [
            np.sqrt(_compute_text_statistics(texts, words, n_distinct, count_norms)),
            np.ones(metadata_buckets.shape),
        ]
    )
    insert_idx = np.repeat(offsets(n_distinct)[:-1], dense_features.shape[1])
    entries = records(
        feature=np.insert(
            N_FEATURES - WORD_BUCKETS + bucket, insert_idx, dense_features.ravel()
        ).astype(np.int32),
        value=np.insert(
            count / count_norms[text_idx], insert_idx, dense_values.ravel()
        ).astype(np.float32),
    )
    return lists(
        np.repeat(np.arange(n), n_distinct + dense_features.shape[1]), entries, n
    )


def _metadata_buckets(docs: DataFrame, metadata: Sequence[Column | str]) -> Column:
    """Hash each metadata column to a bucket. Numbers are log2-binned first, and null is treated as its own value."""
    columns = [
        col(column) if isinstance(column, str) else column for column in metadata
    ]
    tokens = (
        (
            floor(log2(F.abs(column.cast("double")) + 1))
            if isinstance(field.dataType, NumericType)
            else column
        )
        for column, field in zip(columns, docs.select(columns).schema)
    )
    buckets = [
        pmod(F.hash(lit(i), token), lit(METADATA_BUCKETS))
        for i, token in enumerate(tokens)
    ]
    return array(*buckets).cast("array<int>")


@dataclass(frozen=True)
class FactorisationMachine:
    """A second-order factorisation machine for binary classification.

    `parameters` has one column per feature plus one for the bias, with linear weights in row 0 and latent factors
    in the remaining rows. Feature values are standardised by subtracting `centre` and multiplying by `scale`.
    """

    parameters: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def _forward(self, rows: pa.ListArray) -> tuple[np.ndarray, ...]:
        entries = rows.flatten()
        sizes = rows.value_lengths().to_numpy()
        feature = entries.field("feature").to_numpy().astype(np.intp)
        starts = offsets(sizes)[:-1]
        value = (
            (entries.field("value").to_numpy() - self.centre[feature])
            * self.scale[feature]
        ).clip(-3, 3)
        terms = self.parameters.take(feature, axis=1) * value
        sums = np.add.reduceat(terms, starts, axis=1)
        interactions = (
            np.square(sums[1:]).sum(axis=0)
            - np.add.reduceat(np.square(terms[1:]).sum(axis=0), starts)
        ) / 2
        return (
            sigmoid((self.parameters[0, -1] + sums[0] + interactions).astype(float)),
            sizes,
            feature,
            value,
            terms,
            sums,
        )

    def predict(self, rows: pa.ListArray) -> np.ndarray:
        return self._forward(rows)[0]

    def trained(self, rows: pa.ListArray, labels: np.ndarray, seed: int) -> np.ndarray:
        """Return new parameters after `STEPS` AdaGrad steps on the logistic loss of random mini-batches."""
        model = replace(self, parameters=self.parameters.copy())
        rng = np.random.default_rng(seed)
        squared_grad_sum = np.full_like(self.parameters, 0.01)
        for batch in rng.integers(len(rows), size=(STEPS, BATCH_EXAMPLES)):
            scores, sizes, feature, value, terms, sums = model._forward(
                rows.take(batch)
            )
            errors = (scores - labels[batch]) / BATCH_EXAMPLES
            entry_grads = np.repeat(sums, sizes, axis=1) - terms
            entry_grads[0] = 1
            entry_grads *= value * np.repeat(errors, sizes)
            gradient = np.array(
                [np.bincount(feature, grad, N_FEATURES + 1) for grad in entry_grads],
                np.float32,
            )
            gradient += WEIGHT_DECAY * model.parameters
            gradient[0, -1] = errors.sum()
            squared_grad_sum += np.square(gradient)
            model.parameters[:] -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model.parameters


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: tuple[Column | str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    n_factors: int = 4,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a quality model on at most `max_examples` rows from `sample_labelled_examples`.

    The result does not depend on input partitioning. Only model parameters are collected to the driver. With no
    training examples, every score is close to 0.5.
    """
    features = block_udf(_extract_features, FEATURES_TYPE)(
        "content.text", "content.marks"
    )
    content = struct(
        to_utf8_bytes(text).alias("text"),
        _metadata_buckets(docs, metadata).alias("marks"),
    )
    sample = sample_labelled_examples(
        docs, labels, label, content, doc_id, max_examples
    )
    examples = materialize(
        sample.select("example", "label", features.alias("features"))
    )

    statistics = [
        col("features")[index]["value"].cast("decimal(12,6)")
        for index in range(N_STATISTICS)
    ]
    n_examples, *sums = examples.agg(
        F.count("*"), *map(F.sum, statistics), *(F.sum(x * x) for x in statistics)
    ).first()
    mean, mean_square = np.array([total or 0 for total in sums], float).reshape(
        2, -1
    ) / max(n_examples, 1)
    centre = np.zeros(N_FEATURES, np.float32)
    scale = np.ones(N_FEATURES, np.float32)
    centre[:N_STATISTICS], scale[:N_STATISTICS] = mean, 0.5 / np.sqrt(
        mean_square - mean**2 + 1e-3
    )
    parameters = (
        np.random.default_rng(0)
        .normal(0, 0.01, (1 + n_factors, N_FEATURES + 1))
        .astype(np.float32)
    )
    fm = FactorisationMachine(parameters, centre, scale)

    n_tasks = math.ceil(n_examples / EXAMPLES_PER_TASK)
    for seed in range(AVERAGINGS if n_examples else 0):
        fm = _train_and_average(fm, examples, n_tasks, seed)
    return QualityModel(fm, tuple(metadata))


def _train_and_average(
    fm: FactorisationMachine, examples: DataFrame, n_tasks: int, seed: int
) -> FactorisationMachine:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("example")
        parameters = fm.trained(
            shard["features"].combine_chunks(), shard["label"].to_numpy(), seed
        )
        return pa.table(
            {"task": shard["task"][:1], "parameters": [parameters.tobytes()]}
        )

    shards = examples.withColumn("task", pmod(F.hash("example"), lit(n_tasks))).groupBy(
        "task"
    )
    results = sorted(
        shards.applyInArrow(train_shard, "task int, parameters binary").collect()
    )
    mean = np.mean(
        [np.frombuffer(result.parameters, np.float32) for result in results], axis=0
    )
    return replace(fm, parameters=mean.reshape(fm.parameters.shape))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "quality"
) -> DataFrame:
    """Add the predicted probability of label 1 as `output`, replacing any existing column, in one map-only pass.

    The score depends only on the full text and the model's metadata columns. Duplicate rows are preserved and get
    the same score. Null text is scored as an empty string. Empty input returns no rows.
    """
    fm = model.machine
    score_udf = block_udf(
        lambda *columns: pa.array(fm.predict(_extract_features(*columns))),
        "double",
        block_size=1 << 20,
    )
    return with_computed_column(
        docs,
        output,
        score_udf(to_utf8_bytes(text), _metadata_buckets(docs, model.metadata)),
    )
