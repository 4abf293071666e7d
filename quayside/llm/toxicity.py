"""Toxicity scoring with a fuzzy lexicon, using the context of each match to distinguish quotation from direct use.

`fit_toxicity` learns the terms, their known false positives and the feature weights from labelled documents.
`score_toxicity` is a single map-only pass over the corpus.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import attrgetter
from os.path import commonprefix
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    log,
    octet_length,
    substring,
    transform,
)

from quayside.llm.blocks import (
    block_udf,
    count_pairs,
    items,
    lists,
    records,
    to_utf8_bytes,
    with_computed_column,
    with_struct_fields,
)
from quayside.llm.lexicon import NO_MATCH, Lexicon
from quayside.llm.simhash import fingerprint
from quayside.llm.training import MAX_EXAMPLES, sample_labelled_examples, sigmoid
from quayside.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    positions_in,
    split_words,
)
from quayside.session import materialize

# Characters that replace letters in obfuscated words, and so are not treated as word separators.
MASK_CHARS = "*$@"
# UTF-8 byte patterns for Latin-1 symbols such as « and ¿, general punctuation such as “ and —, and emoji.
MULTIBYTE_SYMBOLS = re.compile(
    rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xf0\x9f[\x80-\xbf]{2}"
)
OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<![^\s(\[:])["'])(?:[^"“”«»'’]|(?<=\w)['’](?=\w))*+\Z"""
)
CLOSE_QUOTE = re.compile(r"""[^"“”„«»]*?(?:[”»]|(?<!\s)["“'’](?!\w))""")
# English, German, French and Spanish cue words for reported speech or word mentions, and for second-person address.
REPORTED_SPEECH_CUES = frozenset(
    """said says wrote called calling quote quoted word words term phrase slur insult
    sagte nannte zitat wort begriff disait traité citation mot terme dijo llamó palabra término""".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yourself ur bist dich dein toi vous eres tú usted".split()
)
WINDOW_WORDS, WINDOW_BYTES = 4, 120

# `abuse` sums all matches, weighted by context and spelling. The other features let training adjust that weighting.
FEATURES = ("constant", "abuse", "aimed", "quoted")
PRIOR_WEIGHTS = (-3.0, 5.0, 0.0, 0.0)
# Maximum discount that a reported-speech cue applies to a match that is not enclosed in quotation marks.
CUE_DISCOUNT = 0.4
# Prior rate of unknown false positives per byte of clean text, indexed by edit distance.
PRIOR_FALSE_MATCH_RATES = (1e-4, 1e-4, 4e-4)
# Expected number of false positives in a text at which the weight of a fuzzy match is halved.
HALVING_CHANCE = 1 / 16
STEM_LENGTH = 4
MIN_LOG_LIKELIHOOD_RATIO = 7
MAX_STRENGTH = 0.2
NEAR_DUPLICATE_BITS = 14


def context_scores(before: str, after: str) -> tuple[float, float]:
    """Return two scores from 0 to 1: confidence that a term is quoted, and that it targets the reader.

    Enclosing quotation marks give a quoted score of 1. The weight of a cue word decays with its distance from the
    term. A reported-speech cue alone gives only a partial quoted score, which falls to 0 as the targeted score rises.
    """
    context_words = (
        re.findall(r"\w+", before.lower())[::-1][:WINDOW_WORDS],
        re.findall(r"\w+", after.lower())[:WINDOW_WORDS],
    )

    def score_proximity(cues: frozenset[str]) -> float:
        distances = (
            distance
            for side in context_words
            for distance, word in enumerate(side)
            if word in cues
        )
        return 1 - min(distances, default=2 * WINDOW_WORDS) / (2 * WINDOW_WORDS)

    in_quotes = CLOSE_QUOTE.match(after) and OPEN_QUOTE.search(before)
    targeted = score_proximity(SECOND_PERSON_CUES)
    return (
        1.0
        if in_quotes
        else CUE_DISCOUNT * score_proximity(REPORTED_SPEECH_CUES) * (1 - targeted)
    ), targeted


def _normalise_words(texts: list[bytes]) -> tuple[TokenizedTexts, pa.Array]:
    """Return the tokenized texts and their normalised vocabulary: lowercased, with mask characters trimmed."""
    cleaned_texts = [
        (
            MULTIBYTE_SYMBOLS.sub(lambda match: b" " * len(match[0]), text)
            if not text.isascii()
            else text
        )
        for text in texts
    ]
    tokens = split_words(
        cleaned_texts, NOT_ALPHANUMERIC.translate(None, MASK_CHARS.encode())
    )
    return tokens, pc.ascii_trim(
        pc.utf8_lower(tokens.vocabulary.cast(pa.string())), MASK_CHARS
    )


def _distinct_normalised_words(texts: pa.Array) -> pa.ListArray:
    tokens, forms = _normalise_words(items(texts))
    forms = forms.dictionary_encode()
    text_indices, form_ids, _ = count_pairs(
        tokens.texts(), forms.indices.to_numpy()[tokens.ids]
    )
    return lists(text_indices, forms.dictionary.take(form_ids), len(texts))


class TermMatch(NamedTuple):
    """A lexicon match: its normalised form, the row index of its text, its byte offsets and its edit distance."""

    form: str
    row: int
    start: int
    end: int
    edits: int


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lowercase terms, an allowlist of known false positives (`harmless`) and the feature weights.

    `chance_rates` estimate how often clean text contains other false positives, which can be mistaken for misspellings.
    """

    lexicon: Lexicon
    harmless: tuple[str, ...] = ()
    weights: tuple[float, ...] = PRIOR_WEIGHTS
    chance_rates: tuple[float, ...] = PRIOR_FALSE_MATCH_RATES

    def hits(self, texts: list[bytes]) -> Iterator[TermMatch]:
        tokens, forms = _normalise_words(texts)
        edit_distances = self.lexicon.distances(items(forms))
        edit_distances[
            positions_in(forms, pa.array(self.harmless, pa.string())) >= 0
        ] = NO_MATCH
        positions = np.flatnonzero((edit_distances != NO_MATCH)[tokens.ids])
        match_columns = (
            tokens.text_of(positions),
            *tokens.byte_spans(positions, positions),
            edit_distances[tokens.ids[positions]],
        )
        return map(
            TermMatch,
            items(forms.take(tokens.ids[positions])),
            *(column.tolist() for column in match_columns),
        )

    def assess(self, block: pa.Array) -> pa.StructArray:
        """Return the toxicity score, `FEATURES` values and distinct matched words for each text.

        Exact matches and terms obfuscated with symbols or digits get full weight, doubled if they target the reader.
        Other matches are discounted by the expected number of false positives in a text of this length, and halved
        on each repeat, since a repeated spelling is likely to be a legitimate word.
        """
        texts = items(block)
        terms = set(self.lexicon.terms)
        raw_features = np.zeros((len(texts), len(FEATURES) - 1))
        match_counts = [Counter() for _ in texts]
        for form, row, start, end, edit_distance in self.hits(texts):
            context = (
                texts[row][max(0, start - WINDOW_BYTES) : start],
                texts[row][end : end + WINDOW_BYTES],
            )
            quoted, targeted = context_scores(
                *(side.decode(errors="ignore") for side in context)
            )
            false_match_penalty = (
                self.chance_rates[edit_distance] * len(texts[row]) / HALVING_CHANCE
            )
            weight = (
                1.0
                if form in terms or not form.isalpha()
                else 0.5 ** match_counts[row][form] / (1 + false_match_penalty)
            )
            unquoted_weight = weight * (1 - quoted)
            raw_features[row] += (
                unquoted_weight * (1 + targeted),
                unquoted_weight * targeted,
                weight * quoted,
            )
            match_counts[row][form] += 1
        features = np.column_stack([np.ones(len(texts)), np.log1p(raw_features)])
        return records(
            toxicity=sigmoid((features * self.weights).sum(axis=1)),
            toxic_words=pa.array(
                [sorted(forms) for forms in match_counts], pa.list_(pa.string())
            ),
            features=pa.array(features.tolist()),
        )

    def assessment(self, text_col: str) -> Column:
        return block_udf(
            self.assess,
            "toxicity double, toxic_words array<string>, features array<double>",
        )(to_utf8_bytes(text_col))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the matched `toxic_words`, replacing existing columns with those names.

    The score depends only on the full text, so duplicate rows are kept and get the same score. Null or empty
    text is scored as having no matches. An empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, model.assessment(text_col).dropFields("features"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` rows from `sample_labelled_examples`. No other limit is applied.

    Each toxic example is augmented with a copy whose terms are misspelled. Features with no signal in the examples
    keep their prior weight. Unless both classes are present, no terms are selected and all texts get the same score.
    """
    examples = materialize(
        sample_labelled_examples(
            docs, labels, label_col, col(text_col), id_col, max_examples
        )
    )
    model, singletons = _learn_false_matches(
        examples, ToxicityModel(_learn_lexicon(_deduplicate_toxic_examples(examples)))
    )
    misspelled_features_udf = block_udf(
        partial(_misspelled_features, model), "array<double>"
    )
    augmented = examples.filter(col("label") == 1).select(
        misspelled_features_udf(to_utf8_bytes("content")), "label"
    )
    training_data = (
        examples.select(model.assessment("content")["features"], "label")
        .union(augmented)
        .toArrow()
    )
    matrix = np.column_stack(
        [
            pc.list_flatten(training_data[0]).to_numpy().reshape(-1, len(FEATURES)),
            training_data[1].to_numpy(),
        ]
    )
    matrix = matrix[np.lexsort(matrix.T)]
    return replace(
        model,
        harmless=model.harmless + singletons,
        weights=_learn_weights(matrix[:, :-1], matrix[:, -1]),
    )


def _misspelled_features(model: ToxicityModel, block: pa.Array) -> pa.ListArray:
    """Inject misspellings into the texts and return their `FEATURES` values.

    Both steps share one UDF because two would need two Python workers per task. An executor keeps every worker it
    has started, along with its memory, for as long as later jobs use Python.
    """
    return model.assess(_inject_misspellings(model, block)).field("features")


def _inject_misspellings(model: ToxicityModel, block: pa.Array) -> pa.Array:
    """Delete, substitute or insert one letter in each match. The edits are deterministic for a given text."""
    texts = items(block)
    for row, matches in groupby(list(model.hits(texts)), attrgetter("row")):
        rng = random.Random(texts[row])
        parts = []
        cursor = 0
        for form, _, start, end, _ in matches:
            position = rng.randrange(len(form))
            letter = rng.choice(ascii_lowercase)
            inserted, n_deleted = rng.choice([("", 1), (letter, 1), (letter, 0)])
            parts += [
                texts[row][cursor:start],
                (form[:position] + inserted + form[position + n_deleted :]).encode(),
            ]
            cursor = end
        texts[row] = b"".join([*parts, texts[row][cursor:]])
    return pa.array(texts, pa.binary())


def _deduplicate_toxic_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate toxic examples, so that rare words in a heavily duplicated text are not learned as toxic."""
    toxic_examples = (
        examples.filter(col("label") == 1)
        .select("example", fingerprint("content").alias("print"))
        .toArrow()
    )
    toxic_examples = toxic_examples.sort_by("example")
    simhashes = toxic_examples["print"].to_numpy().view(np.uint64)
    is_duplicate = [
        (np.bitwise_count(simhashes[:row] ^ simhash) <= NEAR_DUPLICATE_BITS).any()
        for row, simhash in enumerate(simhashes)
    ]
    duplicates = examples.sparkSession.createDataFrame(
        toxic_examples.filter(np.array(is_duplicate, bool))
    )
    return examples.join(broadcast(duplicates), "example", "left_anti")


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn a lexicon of the words in toxic examples that predict the label, either directly or through their stem.

    Stems pool the evidence for rare inflections. A key (a word or a stem) is a candidate if it is significantly
    overrepresented in toxic examples; `_select_toxic_keys` then drops keys that only co-occur with toxic terms.
    """

    def to_stem_key(word: Column) -> Column:
        return concat(substring(word, 1, STEM_LENGTH), lit("-"))

    base_rate = examples.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    tokenized = with_computed_column(
        examples,
        "words",
        block_udf(_distinct_normalised_words, "array<string>")(
            to_utf8_bytes("content")
        ),
    )
    keys = concat("words", array_distinct(transform("words", to_stem_key)))
    example_keys = tokenized.select("example", "label", explode(keys).alias("key"))
    toxic_count = col("toxic")
    clean_count = col("seen") - col("toxic")
    toxic_rate = (toxic_count + base_rate) / (col("seen") + 1)
    log_likelihood_ratio = toxic_count * log(
        toxic_rate / base_rate
    ) + clean_count * log((1 - toxic_rate) / (1 - base_rate))
    candidates = (
        example_keys.groupBy("key")
        .agg(count("*").alias("seen"), F.sum("label").alias("toxic"))
        .filter(
            (toxic_rate > base_rate + (1 - base_rate) / 3)
            & (log_likelihood_ratio > MIN_LOG_LIKELIHOOD_RATIO)
        )
    )
    toxic_keys = _select_toxic_keys(
        example_keys.filter(col("label") == 1).join(candidates, "key").toArrow()
    )
    word = col("word")
    toxic_words = (
        tokenized.filter(col("label") == 1)
        .select(explode("words").alias("word"))
        .filter(
            (word != "") & (word.isin(toxic_keys) | to_stem_key(word).isin(toxic_keys))
        )
    )
    return _build_lexicon(
        dict(toxic_words.groupBy(word).count().collect()), set(toxic_keys)
    )


def _build_lexicon(word_counts: dict[str, int], toxic_keys: set[str]) -> Lexicon:
    """Build a lexicon from toxic words, adding the common prefix of their inflections as a stem to match unseen ones.

    No stem is added if one word accounts for most of its occurrences, as that is no evidence about other words with
    the same prefix. Outliers that are much rarer than the rest of their group are not allowed to shorten the stem.
    """
    terms, stems = [], []
    for _, words in groupby(sorted(word_counts), lambda word: word[:STEM_LENGTH]):
        top_word, *others = prefix_group = sorted(
            words, key=word_counts.get, reverse=True
        )
        terms += [top_word, *toxic_keys.intersection(others)]
        if word_counts[top_word] < sum(map(word_counts.get, others)):
            stems.append(
                commonprefix(
                    [
                        word
                        for word in prefix_group
                        if 10 * word_counts[word] > word_counts[others[0]]
                    ]
                )
            )
            terms += [word for word in prefix_group if word.startswith(stems[-1])]
    return Lexicon(terms, stems)


def _select_toxic_keys(occurrences: pa.Table) -> list[str]:
    """Select the keys that explain the toxic label, using a noisy-OR model fitted by expectation maximisation.

    Responsibility for each toxic example is split among its keys, so words that co-occur with toxic terms by chance
    get almost none. The strength of a key is capped at `MAX_STRENGTH`, so toxic terms that often co-occur do not
    explain each other away.
    """
    occurrences = occurrences.sort_by([("key", "ascending"), ("example", "ascending")])
    keys, examples = (
        occurrences[name].combine_chunks().dictionary_encode()
        for name in ("key", "example")
    )
    key_ids = keys.indices.to_numpy()
    example_ids = examples.indices.to_numpy()
    doc_freq = occurrences["seen"].to_numpy()
    strength = np.full(len(keys.dictionary), 0.01)
    for _ in range(30):
        toxic_prob = 1 - 0.99 * np.exp(
            np.bincount(example_ids, np.log1p(-strength[key_ids]))
        )
        strength = np.minimum(
            np.bincount(
                key_ids, strength[key_ids] / toxic_prob[example_ids] / (doc_freq + 1)
            ),
            MAX_STRENGTH,
        )
    return items(keys.dictionary.filter(strength > MAX_STRENGTH / 2))


def _learn_false_matches(
    examples: DataFrame, model: ToxicityModel
) -> tuple[ToxicityModel, tuple[str, ...]]:
    """Return the model with recurring false positives allowlisted, along with the false positives seen only once.

    A false positive is a matched word that occurs mostly in clean examples. The singletons estimate the rate of
    unseen false positives in new texts (Good, 1953). They must stay off the allowlist while the weights are fitted,
    so that the training examples are representative of new texts.
    """
    matches = examples.select(
        "label", explode(model.assessment("content")["toxic_words"]).alias("word")
    )
    word_stats = matches.groupBy("word").agg(
        count("*").alias("seen"), avg("label").alias("share")
    )
    doc_freq = dict(
        sorted(word_stats.filter(col("share") < 1 / 3).select("word", "seen").collect())
    )
    singletons, recurring = (
        tuple(word for word in doc_freq if (doc_freq[word] > 1) == is_recurring)
        for is_recurring in (False, True)
    )
    clean_bytes = (
        examples.filter(col("label") == 0)
        .agg(F.sum(octet_length("content")))
        .first()[0]
        or 0
    )
    counts_by_distance = np.bincount(
        model.lexicon.distances(list(singletons)), minlength=NO_MATCH
    )
    rates = (counts_by_distance + 1) / (
        clean_bytes + 1 / np.array(PRIOR_FALSE_MATCH_RATES)
    )
    return (
        replace(model, harmless=recurring, chance_rates=tuple(rates.tolist())),
        singletons,
    )


def _learn_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, with a unit Gaussian prior centred on `PRIOR_WEIGHTS`."""
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(100):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + weights - PRIOR_WEIGHTS
        step = np.linalg.solve(
            features.T * (scores * (1 - scores)) @ features + np.eye(len(weights)),
            gradient,
        )
        weights -= step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())
