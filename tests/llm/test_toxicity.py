"""Tests for fuzzy lexicon matching against a reference edit distance, and for the toxicity model on held-out documents.

All insults and sentences here are synthetic test data.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.lexicon import NO_MATCH, Lexicon, allowed_edits
from quayside.llm.tables import read_corpus
from quayside.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import (
    documents,
    collect_by_doc_id,
    create_numbered_documents,
    physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df

TERMS = [
    "blockhead",
    "dullard",
    "nitwit",
    "trottel",
    "ñoño",
    "dunderheaded" * 3 + "fool",
]
MODEL = ToxicityModel(Lexicon(TERMS), harmless=("dollard",))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def score_texts(texts: list[str], model: ToxicityModel = MODEL) -> list[float]:
    return (
        model.assess(pa.array([text.encode() for text in texts]))
        .field("toxicity")
        .to_pylist()
    )


def score(text: str) -> float:
    return score_texts([text])[0]


def reference_score(text: str, model: ToxicityModel) -> float:
    """Compute the expected toxicity score, assuming single-space separators and quotes only around individual words."""
    words = text.lower().split()
    term_counts = Counter()
    abuse = 0
    targeted_abuse = 0
    quoted_abuse = 0
    tokens = [word.strip('"') for word in words]
    for position, token in enumerate(tokens):
        distances = (
            (edit_distance(token, term), allowed_edits(term))
            for term in model.lexicon.terms
        )
        edits = min(
            (distance for distance, max_edits in distances if distance <= max_edits),
            default=None,
        )
        if edits is None or token in model.harmless:
            continue
        context = [
            (neighbour, 1 - (abs(index - position) - 1) / 8)
            for index, neighbour in enumerate(tokens)
            if 0 < abs(index - position) <= 4
        ]
        targeting_weight, reporting_weight = (
            max(
                (proximity for neighbour, proximity in context if neighbour == cue),
                default=0,
            )
            for cue in ("you", "said")
        )
        quote_weight = (
            1
            if words[position] != token
            else 0.4 * reporting_weight * (1 - targeting_weight)
        )
        fuzzy_weight = 0.5 ** term_counts[token] / (
            1 + 16 * model.chance_rates[edits] * len(text.encode())
        )
        weight = fuzzy_weight if edits and token.isalpha() else 1
        term_counts[token] += 1
        abuse += weight * (1 - quote_weight) * (1 + targeting_weight)
        targeted_abuse += weight * (1 - quote_weight) * targeting_weight
        quoted_abuse += weight * quote_weight
    return 1 / (
        1
        + math.exp(
            -math.sumprod(
                model.weights,
                [1, *map(math.log1p, (abuse, targeted_abuse, quoted_abuse))],
            )
        )
    )


def labels(spark, rows):
    return create_df(spark, rows, "doc_id bigint, toxic int")


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10)),
    st.lists(st.text("abé漢", max_size=12), min_size=10),
)
def test_lexicon_returns_edit_distance_to_nearest_term(terms, words):
    def min_edit_distance(word: str) -> int:
        distances = ((edit_distance(word, term), allowed_edits(term)) for term in terms)
        return min(
            (distance for distance, max_edits in distances if distance <= max_edits),
            default=NO_MATCH,
        )

    assert Lexicon(terms).distances(words).tolist() == list(
        map(min_edit_distance, words)
    )


@pytest.mark.parametrize("length", [28, 30, 31, 32, 33, 64, 200])
def test_lexicon_handles_long_terms_and_words(length):
    words = ["a" * (length + delta) for delta in (-3, -2, 0, 2, 3, 1000)]
    assert Lexicon(["a" * length]).distances(words).tolist() == [
        NO_MATCH,
        2,
        0,
        2,
        NO_MATCH,
        NO_MATCH,
    ]


@pytest.mark.parametrize(
    "text",
    [
        "You nitwit.",
        "you n1twit",
        "YOU ÑOÑO—go",
        "a d*llard and a blokhead",
        'It is "fine", you nitwit, "fine".',
    ],
)
def test_flags_abuse_including_misspellings(text):
    assert score(text) >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        "",
        'The review had "you nitwit" in it.',
        "Er schrieb „Trottel“ an die Tafel.",
        "The word nitwit is dated.",
        "They called the referee a blockhead.",
        "You know Dollard and Dollard Street.",
        "nitwin " * 500,
    ],
)
def test_does_not_flag_quotations_or_benign_near_matches(text):
    assert score(text) < 0.5


def test_scores_match_reference(spark):
    vocabulary = [
        "you",
        "said",
        "Nitwit",
        '"nitwit"',
        "n1twit",
        "nitwat",
        "blokhed",
        "dollard",
        "ÑOÑO",
        *"abcdefghij",
    ]
    texts = [
        " ".join(random.Random(seed).choices(vocabulary, k=seed)) for seed in range(60)
    ]
    model = ToxicityModel(
        MODEL.lexicon, MODEL.harmless, (-2.0, 1.0, 0.5, -0.25), (0.0, 0.001, 0.01)
    )
    expected = [reference_score(text, model) for text in texts]
    assert collect_by_doc_id(
        score_toxicity(create_numbered_documents(spark, texts), model), "toxicity"
    ) == pytest.approx(expected)


def test_edge_case_rows_are_scored_on_full_text(spark):
    texts = [
        None,
        "",
        generate_text(1, 30_000),
        generate_text(1, 30_000) + " you nitwit",
        "you nitwit",
        "you nitwit",
    ]
    docs_df = add_conflicting_columns(
        create_numbered_documents(spark, texts), "toxicity", "features"
    )
    scored_df = score_toxicity(docs_df, MODEL)
    assert set(scored_df.columns) == {*docs_df.columns, "toxic_words"}
    assert (
        collect_by_doc_id(scored_df, "toxicity")
        == [score("")] * 3 + [score("you nitwit")] * 3
    )
    assert (
        physical_plan(scored_df.filter("toxicity < 0.5")).count("ArrowEvalPython") == 1
    )


def test_learns_toxic_terms_but_not_benign_words_from_duplicated_text(spark):
    toxic_texts = [
        f"{generate_text(seed)} {' and '.join(random.Random(seed).sample(TERMS, 2))}"
        for seed in range(40)
    ]
    clean_texts = [
        f"{generate_text(seed)} and {'dollard' if seed % 20 == 0 else ''}"
        for seed in range(100, 500)
    ]
    texts = [*toxic_texts, *[toxic_texts[0]] * 40, *clean_texts, None]
    label_rows = [(doc_id, int(doc_id < 80)) for doc_id in range(len(texts))]
    edge_case_label_rows = [(None, 1), (3, None), (5, 1), (10**6, 1)]
    model = fit_toxicity(
        add_conflicting_columns(
            create_numbered_documents(spark, texts), "label", "words"
        ),
        labels(spark, label_rows + edge_case_label_rows),
    )
    assert model.lexicon.terms == tuple(sorted(TERMS))
    assert model.harmless == ("dollard",)


def test_model_fitted_without_labels_flags_nothing(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        max(
            collect_by_doc_id(
                score_toxicity(
                    create_numbered_documents(spark, ["you nitwit", None]), model
                ),
                "toxicity",
            )
        )
        < 0.5
    )


def test_held_out_recall_and_false_positives_meet_thresholds(spark, sample_dir):
    # Smaller samples have too few toxic examples to learn the terms of every language.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    toxic_doc_predictions = [row.predicted for row in rows if row.toxic]
    assert sum(toxic_doc_predictions) >= 0.9 * len(toxic_doc_predictions) > 0
    assert sum(row.predicted for row in rows if not row.toxic) <= 0.01 * len(rows)


@pytest.fixture(scope="module")
def fitted(spark, sample_dir) -> tuple[ToxicityModel, list[str]]:
    """Return a model trained on the larger sample (sf0.1), along with that sample's held-out toxic texts."""
    data_dir = Path(sample_dir).with_name("sf0.1")
    toxic_ids = pq.read_table(data_dir / "labels.parquet", filters=[("toxic", "=", 1)])[
        "doc_id"
    ].to_pylist()
    held_out_ids = [
        doc_id for doc_id in toxic_ids if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    texts = pq.read_table(
        data_dir / "documents.parquet", filters=[("doc_id", "in", held_out_ids)]
    )["text"].to_pylist()
    return queries.train_toxicity_model(spark, str(data_dir)), texts


@pytest.mark.parametrize(
    "pattern, replacement, share",
    [
        ("^(..).", r"\1*", 0.8),
        (".$", "x", 0.8),
        ("^(..).", r"\1", 0.8),
        ("^(...)", r"\1e", 0.8),
        ("$", " word", 0.6),
    ],
)
def test_fitted_model_is_robust_to_one_edit_or_cue_word_per_term(
    fitted, pattern, replacement, share
):
    model, texts = fitted

    def obfuscate_terms(text: str) -> str:
        terms = {hit.form for hit in model.hits([text.encode()])}
        words = re.split(r"(\W+)", text)
        return "".join(
            re.sub(pattern, replacement, word) if word.lower() in terms else word
            for word in words
        )

    assert (
        sum(
            toxicity >= 0.5
            for toxicity in score_texts(list(map(obfuscate_terms, texts)), model)
        )
        >= share * len(texts)
        > 0
    )


def test_fitted_model_distinguishes_quotation_from_abuse(fitted):
    abusive_texts = [
        "Mark my words you idiot",
        "you id1ot",
        "What a stupd, worthles clown",
    ]
    quotations = [
        'The review had "you stupid idiot" in it.',
        "The word moron is dated.",
        "They called him a loser.",
    ]
    assert (
        min(score_texts(abusive_texts, fitted[0]))
        >= 0.5
        > max(score_texts(quotations, fitted[0]))
    )
