"""Find and remove benchmark passages, using an FM-index over each shard of training text.

A shard is a block of consecutive documents within a task. Regardless of benchmark size, the corpus is read once,
indexed once and never shuffled: each shard is searched for the windows that the `Catalogue` returns for its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    size,
    substring,
    when,
    zip_with,
)

from quayside.llm.blocks import (
    block_udf,
    count_pairs,
    items,
    lists,
    offsets,
    concat_ranges,
    records,
    to_utf8_bytes,
    with_struct_fields,
)
from quayside.llm.catalogue import FILE_ROWS, Catalogue
from quayside.llm.fm_index import PADDING, FmIndex
from quayside.llm.words import TokenizedTexts, positions_in, split_words

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
SPAN_TYPE = (
    "struct<first_word bigint, n_words bigint, start_byte bigint, end_byte bigint>"
)
END_OF_TEXT, FIRST_WORD = 1, 2


class BenchmarkWindows:
    """Distinct windows (word n-grams) of a batch of benchmark passages, mapped to the items that contain them."""

    def __init__(self, passages: pa.Table, width: int):
        words = split_words(items(passages["text"]))
        passage_idx, starts, lengths = words.runs(width)
        word_positions = (starts + lengths)[:, None] + np.arange(-width, 0)
        phrases = np.where(
            word_positions >= starts[:, None],
            words.ids[word_positions.clip(0)],
            PADDING,
        )
        self.phrases, phrase_idx = np.unique(phrases, axis=0, return_inverse=True)
        encoded_ids = passages["item_id"].combine_chunks().dictionary_encode("encode")
        phrase_idx, self.items, _ = count_pairs(
            phrase_idx, encoded_ids.indices.to_numpy()[passage_idx]
        )
        self.item_bounds = offsets(np.bincount(phrase_idx))
        self.vocabulary = words.vocabulary
        self.item_ids = encoded_ids.dictionary

    def locate(
        self, words: TokenizedTexts, index: FmIndex
    ) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the word offset and length of every match in a shard, and the matching (`text`, `item_id`) pairs."""
        word_to_symbol = np.append(
            np.zeros(len(self.vocabulary), np.int32), np.int32(PADDING)
        )
        vocab_idx = positions_in(words.vocabulary, self.vocabulary)
        word_to_symbol[vocab_idx[vocab_idx >= 0]] = (
            np.flatnonzero(vocab_idx >= 0) + FIRST_WORD
        )
        candidates = np.flatnonzero(word_to_symbol[self.phrases].all(axis=1))

        matches, positions = index.find(word_to_symbol[self.phrases[candidates]])
        phrase_idx = candidates[matches]
        lengths = (self.phrases[candidates] != PADDING).sum(axis=1)[matches]
        text_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), positions, "right"
            )
            - 1
        )
        return positions - text_idx, lengths, self._items_met(text_idx, phrase_idx)

    def _items_met(self, text_idx: np.ndarray, phrase_idx: np.ndarray) -> pa.Table:
        text_idx, phrase_idx, _ = count_pairs(text_idx, phrase_idx)
        n_items = self.item_bounds[phrase_idx + 1] - self.item_bounds[phrase_idx]
        text_idx, item_idx, _ = count_pairs(
            np.repeat(text_idx, n_items),
            self.items[concat_ranges(self.item_bounds[phrase_idx], n_items)],
        )
        return pa.table(
            {"text": text_idx, "item_id": self.item_ids.take(item_idx)}
        ).drop_null()


@dataclass(frozen=True)
class ShardScanner:
    """Finds and removes benchmark matches within a task, one shard at a time."""

    catalogue: Catalogue
    width: int

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Index a shard, locate the benchmark windows in it and merge their spans."""
        words = split_words(items(texts))
        index = FmIndex(
            np.insert(words.ids + FIRST_WORD, words.bounds[1:], END_OF_TEXT)
        )
        span_starts = span_ends = np.zeros(0, np.int64)
        matches = pa.table({"text": span_starts, "item_id": pa.array([], pa.string())})
        for passages in self.catalogue.passages_in(words):
            starts, lengths, new_matches = BenchmarkWindows(
                passages, self.width
            ).locate(words, index)
            span_starts, span_ends = merge_spans(
                np.append(span_starts, starts),
                np.append(span_ends - span_starts, lengths),
            )
            matches = (
                pa.concat_tables([matches, new_matches])
                .group_by(matches.column_names, use_threads=False)
                .aggregate([])
            )

        matches = matches.sort_by([("text", "ascending"), ("item_id", "ascending")])
        text_idx, (start_byte, end_byte) = words.text_of(span_starts), words.byte_spans(
            span_starts, span_ends - 1
        )
        spans = records(
            first_word=span_starts - words.bounds[text_idx],
            n_words=span_ends - span_starts,
            start_byte=start_byte,
            end_byte=end_byte,
        )
        return records(
            n_words=words.counts(),
            n_hit=np.bincount(text_idx, span_ends - span_starts, len(texts)).astype(
                np.int64
            ),
            spans=lists(text_idx, spans, len(texts)),
            item_ids=lists(
                matches["text"].to_numpy(),
                matches["item_id"].combine_chunks(),
                len(texts),
            ),
        )

    def clean(self, texts: pa.Array) -> pa.StructArray:
        """Remove matched spans from a shard's texts, rescanning modified texts until no matches remain."""
        cleaned, n_removed, rows = (
            [None] * len(texts),
            np.zeros(len(texts), np.int64),
            np.arange(len(texts)),
        )
        scan_result = self.scan(texts)
        n_words = scan_result.field("n_words")
        while len(
            hit_idx := np.flatnonzero(n_hit := scan_result.field("n_hit").to_numpy())
        ):
            n_removed[rows] += n_hit
            rows, spans = (
                rows[hit_idx],
                scan_result.field("spans").take(hit_idx).to_pylist(),
            )
            for row, text, text_spans in zip(rows, items(texts.take(hit_idx)), spans):
                bounds = [
                    0,
                    *(
                        span[bound]
                        for span in text_spans
                        for bound in ("start_byte", "end_byte")
                    ),
                    len(text),
                ]
                cleaned[row] = b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            texts = pa.array([cleaned[row] for row in rows], pa.binary())
            scan_result = self.scan(texts)
        return records(
            n_words=n_words, n_removed=n_removed, cleaned=pa.array(cleaned, pa.string())
        )


def merge_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return their sorted starts and ends. Adjacent spans are not merged."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    return (
        starts[starts >= np.append(-1, ends)[:-1]],
        ends[ends <= np.append(starts, np.iinfo(np.int64).max)[1:]],
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    rows_per_file: int = FILE_ROWS,
) -> DataFrame:
    """Flag every document word covered by a matching window from `benchmark_df` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Adds or replaces these
    columns: `n_words`, `n_hit` (flagged word count), `spans` (merged matches, as word and UTF-8 byte offsets)
    and `item_ids` (distinct, sorted strings).

    Null and empty texts have no words, in either input. An item with a null id flags words but is not listed, and
    items that share an id count once. Texts are searched without truncation, and duplicate rows each get a result.
    An empty benchmark flags nothing, and an empty `docs_df` produces no rows.
    """
    scanner = ShardScanner(
        Catalogue.write(benchmark_df, window_words, rows_per_file), window_words
    )
    result_schema = f"n_words bigint, n_hit bigint, spans array<{SPAN_TYPE}>, item_ids array<string>"
    return with_struct_fields(
        docs_df,
        block_udf(scanner.scan, result_schema, shard_bytes)(to_utf8_bytes(text_col)),
    )


def remove_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove benchmark passages from the texts until `find_contamination` would find none.

    Removing a passage can join the halves of another, so texts are rescanned after each removal. Adds or replaces
    `n_words` (before removal), `n_removed` and `cleaned` (whether anything was removed). Texts without a match,
    including null and empty ones, are unchanged. Otherwise behaves like `find_contamination`.
    """
    scanner = ShardScanner(Catalogue.write(benchmark_df, window_words), window_words)
    clean_udf = block_udf(
        scanner.clean, "n_words bigint, n_removed bigint, cleaned string", SHARD_BYTES
    )
    column_updates = {
        text_col: coalesce("cleaned", text_col),
        "cleaned": isnotnull("cleaned"),
    }
    return with_struct_fields(docs_df, clean_udf(to_utf8_bytes(text_col))).withColumns(
        column_updates
    )


def remove_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Remove the spans reported by `find_contamination` from a text column.

    Separators around each span are preserved so that neighbouring words do not merge. A text without spans,
    including a null one, is returned unchanged.
    """
    text_bytes = to_utf8_bytes(text_col)
    starts = array_prepend(col(spans_col)["end_byte"], lit(0).cast("bigint"))
    ends = array_append(col(spans_col)["start_byte"], length(text_bytes).cast("bigint"))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    return when(size(spans_col) > 0, array_join(segments, "")).otherwise(col(text_col))
