"""Tests for the factorisation machine against its definition, and for the quality classifier on held-out documents."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import queries
from quayside.llm.quality import (
    N_FEATURES,
    FactorisationMachine,
    QualityModel,
    fit_quality,
    score_quality,
)
from quayside.llm.tables import read_corpus
from quayside.llm.training import bounded_sample, held_out, sigmoid
from tests.llm.support import (
    documents,
    collect_by_doc_id,
    create_numbered_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_df


def labels(spark, rows):
    return create_df(spark, rows, "doc_id bigint, quality int")


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.3, (4, N_FEATURES + 1))
    model = FactorisationMachine(parameters, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    rows = [
        dict(zip(rng.choice(N_FEATURES, n, replace=False), rng.uniform(-1, 1, n)))
        for n in (1, 2, 9)
    ]
    factors = parameters[1:].T
    expected = [
        parameters[0, -1]
        + sum(parameters[0, feature] * value for feature, value in row.items())
        + sum(
            factors[i] @ factors[j] * row[i] * row[j] for i, j in combinations(row, 2)
        )
        for row in rows
    ]
    sparse_features = pa.array(
        [
            [{"feature": feature, "value": value} for feature, value in row.items()]
            for row in rows
        ]
    )
    assert model.predict(sparse_features) == pytest.approx(sigmoid(np.array(expected)))


def reference_features(text: str | None) -> dict[int, float]:
    text_bytes = (text or "").encode()
    words = text_bytes.lower().split()
    counts = Counter(N_FEATURES - 2**15 + zlib.crc32(word) % 2**15 for word in words)
    l2_norm = math.hypot(*counts.values())
    smoothed_word_count = len(words) + 10
    sentence_punctuation = ".,;:?"
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        "\n",
        sentence_punctuation,
        set(string.punctuation) - set(sentence_punctuation),
    )
    statistics = [
        sum(chr(byte) in char_class for byte in text_bytes) / (len(text_bytes) + 50)
        for char_class in char_classes
    ]
    statistics += [
        math.log1p(len(words)),
        math.log((len(text_bytes) + 60) / smoothed_word_count),
        (len(words) - len(counts)) / smoothed_word_count,
    ]
    statistics += [
        sum(left == right for left, right in pairwise(words)) / smoothed_word_count,
        l2_norm / smoothed_word_count,
    ]
    return dict(enumerate(map(math.sqrt, statistics))) | {
        feature: count / l2_norm for feature, count in counts.items()
    }


def test_scores_match_reference_end_to_end(spark):
    rng = np.random.default_rng(1)
    parameters, (centre, scale) = rng.normal(0, 0.2, (4, N_FEATURES + 1)), rng.uniform(
        0, 1, (2, N_FEATURES)
    )
    texts = [
        None,
        "",
        "No no NO!\n42?",
        *(generate_text(seed, 10 * seed) for seed in range(1, 8)),
    ]

    def reference_score(text: str | None) -> float:
        terms = [
            parameters[:, n] * (value - centre[n]) * scale[n]
            for n, value in reference_features(text).items()
        ]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        return 1 / (1 + math.exp(-(parameters[0, -1] + sum(terms)[0] + interactions)))

    scored_df = score_quality(
        create_numbered_documents(spark, texts),
        QualityModel(FactorisationMachine(parameters, centre, scale), ()),
    )
    assert collect_by_doc_id(scored_df, "quality") == pytest.approx(
        list(map(reference_score, texts)), rel=1e-5
    )


def test_learns_nonlinear_xor_interaction(spark):
    rows = [
        (
            n,
            generate_text(n).upper() if n % 2 else generate_text(n),
            "signs" if n % 4 < 2 else None,
        )
        for n in range(400)
    ]
    true_labels = [int(n % 4 in (1, 2)) for n in range(400)]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, genre string")
    model = fit_quality(
        docs_df, labels(spark, list(enumerate(true_labels[:300]))), metadata=["genre"]
    )
    assert [
        round(score)
        for score in collect_by_doc_id(score_quality(docs_df, model), "quality")[300:]
    ] == true_labels[300:]


def test_edge_case_scores_are_independent_of_training_data_partitioning(spark):
    # Every fourth text is deliberately corrupted for the test.
    texts = [
        (
            generate_text(n, 20 + n)
            if n % 4
            else generate_text(n, 20 + n).replace(" ", " | ")
        )
        for n in range(200)
    ]
    texts += [
        None,
        "",
        generate_text(0, 30_000),
        generate_text(0, 30_000).replace(" ", " | "),
        "Go.",
        "Go.",
    ]
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (1, 1),
        (2, None),
        (None, 0),
        (10**6, 0),
    ]
    docs_df = add_conflicting_columns(
        create_numbered_documents(spark, texts),
        "quality",
        "label",
        "content",
        "features",
    )
    single_partition_scores, multi_partition_scores = (
        collect_by_doc_id(
            score_quality(
                docs_df, fit_quality(docs_df.repartition(n), labels(spark, label_rows))
            ),
            "quality",
        )
        for n in (1, 5)
    )
    (
        null_score,
        empty_score,
        long_clean_score,
        long_corrupted_score,
        short_score,
        duplicate_score,
    ) = single_partition_scores[200:]
    assert single_partition_scores == multi_partition_scores
    assert 0 <= null_score == empty_score <= 1 and short_score == duplicate_score
    assert long_corrupted_score < 0.3 < min(long_clean_score, short_score)


def test_empty_training_data_produces_neutral_scores(spark):
    model = fit_quality(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert collect_by_doc_id(
        score_quality(create_numbered_documents(spark, [generate_text(1)]), model),
        "quality",
    ) == [pytest.approx(0.5, abs=0.1)]


def test_sample_is_bounded_and_held_out_split_uses_crc32(spark):
    ids_df = spark.range(-50, 950).withColumnRenamed("id", "doc_id")
    sample = to_multiset(bounded_sample(ids_df, "doc_id", 40))
    assert len(sample) == 40 and sample == to_multiset(
        bounded_sample(ids_df.repartition(7), "doc_id", 40)
    )
    assert to_multiset(ids_df.filter(held_out())) == to_multiset(
        [(n,) for n in range(-50, 950) if zlib.crc32(b"%d" % n) % 5 == 0]
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    assert {row.quality for row in rows} == {0, 1}
    assert sum(row.predicted == row.quality for row in rows) >= 0.98 * len(rows)
