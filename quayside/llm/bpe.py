"""Byte-level BPE encoding and decoding using a merge rank file. Both are map-only operations with no shuffle.

Each task splits a block of texts into pre-tokens, deduplicates them and concatenates them into one linked list.
Adjacent token pairs are bucketed by merge rank, and a hierarchical bitmap finds the lowest non-empty bucket.
Each bucket is merged in one step, so the cost scales with total bytes regardless of any one pre-token's length.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from quayside.llm.blocks import (
    block_udf,
    items,
    lists,
    offsets,
    run_starts,
    to_utf8_bytes,
    with_computed_column,
)
from quayside.llm.words import positions_in

# Pre-tokenization pattern used to build the rank files: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-tokenization follows Unicode 16 to match tiktoken. These are the letters and digits added since 15.1.
ADDED_IN_UNICODE_16 = re.compile(
    "[\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d40-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1"
    "\U000113d3\U000116d0-\U000116e3\U00011bc0-\U00011be0\U00011bf0-\U00011bf9\U00013460-\U000143fa"
    "\U00016100-\U0001611d\U00016130-\U00016139\U00016d40-\U00016d6c\U00016d70-\U00016d79\U00018cff"
    "\U0001ccf0-\U0001ccf9\U0001e5d0-\U0001e5ed\U0001e5f0-\U0001e5fa]"
)
# All code points below U+0378 were assigned long ago, so they need no version check.
UNICODE_16_PREFILTER = re.compile("[^\x00-\u0377]")
BLOCK_BYTES = 3 << 20
NONE = -1


class RankQueue:
    """Bucket priority queue of list positions keyed by rank. A 64-ary hierarchical bitmap tracks non-empty buckets."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [
            [0] * ((n_ranks >> shift) + 1)
            for shift in range(6, n_ranks.bit_length() + 6, 6)
        ]

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping positions whose rank is `NONE`."""
        entries = (ranks.astype(np.int64) << 32 | positions)[ranks != NONE]
        entries.sort()
        starts = run_starts(entries >> 32)
        positions = entries.astype(np.int32)
        for rank, (start, end) in zip(
            (entries[starts] >> 32).tolist(), pairwise([*starts.tolist(), len(entries)])
        ):
            if rank not in self.buckets:
                self.buckets[rank], index = [], rank
                for level in self.levels:
                    level[index >> 6] |= 1 << (index & 63)
                    index >>= 6
            self.buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, following the lowest set bit at each bitmap level."""
        rank = 0
        for level in reversed(self.levels):
            rank = rank << 6 | (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self.levels:
            level[index >> 6] ^= 1 << (index & 63)
            index >>= 6
            if level[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank), dtype=np.intp)


class Vocabulary:
    """BPE vocabulary in which a token's id is its rank. Special tokens come last and are never split or merged."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        specials: Sequence[str] = (),
        pattern: str = SPLIT_PATTERN,
    ):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.specials = tuple(specials)
        self.tokens = pa.array([*tokens, *map(str.encode, specials)], pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pattern = regex.compile(pattern)
        self.special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, sorted(specials, reverse=True)))})"
        )
        pairs = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self.pair_keys, self.pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, NONE)]
        ).T.copy()

    @classmethod
    def load(
        cls, path: str, specials: Sequence[str] = (), pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a local file with a base64 token and its rank on each line. Executors do not need the file."""
        with open(path, "rb") as file:
            tokens = {
                int(rank): base64.b64decode(token)
                for token, rank in filter(None, map(bytes.split, file))
            }
        return cls([tokens[rank] for rank in range(len(tokens))], specials, pattern)

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or `NONE` if the pair cannot be merged."""
        keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(self.pair_keys[indices] == keys, self.pair_ranks[indices], NONE)

    def pre_tokens(self, text: str) -> list[str]:
        if not self.specials:
            return self._split(text)
        parts = enumerate(self.special_pattern.split(text))
        return [
            piece
            for index, part in parts
            for piece in ([part] if index % 2 else self._split(part))
        ]

    def _split(self, text: str) -> list[str]:
        """Return the pattern's matches, treating characters newer than Unicode 16 as neither letters nor digits."""
        unassigned = (
            (char for char in set(text) if unicodedata.category(char) == "Cn")
            if UNICODE_16_PREFILTER.search(text)
            else ()
        )
        replacements = {
            ord(char): "\N{REPLACEMENT CHARACTER}"
            for char in unassigned
            if not ADDED_IN_UNICODE_16.match(char)
        }
        if not replacements:
            return self.pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self.pattern.finditer(text.translate(replacements))
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as token ids. A pre-token that is in the vocabulary maps directly to its id."""
        split_texts = [
            pa.array(self.pre_tokens(text.decode()), pa.string())
            for text in items(texts)
        ]
        pieces = pa.concat_arrays(split_texts).cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets([len(text) for text in split_texts])), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. Returns null for a list that is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        list_offsets = offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                list_offsets, self.tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        vocab_ids = positions_in(pieces, self.tokens)
        lengths = pc.binary_length(pieces).to_numpy() + 1
        piece_offsets = offsets(lengths)
        piece_ids = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        tokens = self.byte_ids[
            np.frombuffer(b" ".join([*items(pieces), b""]), np.uint8)
        ]
        tokens[piece_offsets[1:] - 1] = tokens[(vocab_ids != NONE)[piece_ids]] = NONE
        tokens[piece_offsets[:-1][vocab_ids != NONE]] = vocab_ids[vocab_ids != NONE]
        self._merge(tokens, piece_ids)
        return lists(piece_ids[tokens != NONE], tokens[tokens != NONE], len(pieces))

    def _merge(self, tokens: np.ndarray, piece_ids: np.ndarray) -> None:
        """Apply merges in place, lowest rank first, then leftmost. `NONE` ends a piece and marks removed tokens."""
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        pending_ranks = self.rank_of(tokens, tokens[next_pos]).astype(np.int32)
        queue = RankQueue(len(self.tokens))
        queue.push(pending_ranks, positions)
        while queue:
            rank, bucket = queue.pop()
            merge_pos = bucket = np.sort(bucket[pending_ranks[bucket] == rank])
            if not len(merge_pos):
                continue
            if (piece_ids[merge_pos[1:]] == piece_ids[merge_pos[:-1]]).any():
                merge_pos = self._independent(
                    merge_pos, rank, tokens, piece_ids, prev_pos, next_pos
                )
                queue.push(
                    np.full(len(bucket) - len(merge_pos), rank),
                    np.setdiff1d(bucket, merge_pos, assume_unique=True),
                )
            removed_pos = next_pos[merge_pos]
            tokens[merge_pos], tokens[removed_pos], pending_ranks[removed_pos] = (
                rank,
                NONE,
                NONE,
            )
            next_pos[merge_pos] = next_pos[removed_pos]
            prev_pos[next_pos[merge_pos]] = merge_pos
            changed_pos = np.column_stack([prev_pos[merge_pos], merge_pos]).ravel()
            changed_pos = changed_pos[run_starts(changed_pos)]
            pending_ranks[changed_pos] = new_ranks = self.rank_of(
                tokens[changed_pos], tokens[next_pos[changed_pos]]
            )
            queue.push(new_ranks, changed_pos)

    def _independent(
        self,
        merge_pos: np.ndarray,
        rank: int,
        tokens: np.ndarray,
        piece_ids: np.ndarray,
        prev_pos: np.ndarray,
        next_pos: np.ndarray,
    ) -> np.ndarray:
        """Select the pairs in a bucket for which a batch merge matches sequential left-to-right merging.

        When pairs overlap, as in `aaaa`, every other one is selected. If a merge creates a pair with a lower
        rank, the remaining merges in that piece are deferred until that pair is processed.
        """
        index = np.arange(len(merge_pos))
        overlaps = np.append(False, next_pos[merge_pos[:-1]] == merge_pos[1:])
        merge_pos = merge_pos[
            (index - np.maximum.accumulate(np.where(overlaps, 0, index))) % 2 == 0
        ]
        successor_pos = next_pos[next_pos[merge_pos]]
        left_tokens = np.where(
            np.append(False, successor_pos[:-1] == merge_pos[1:]),
            rank,
            tokens[prev_pos[merge_pos]],
        )
        new_ranks = np.stack(
            [self.rank_of(left_tokens, rank), self.rank_of(rank, tokens[successor_pos])]
        )
        n_prior_blockers = offsets(
            ((new_ranks != NONE) & (new_ranks < rank)).any(axis=0)
        )[:-1]
        return merge_pos[
            n_prior_blockers
            == n_prior_blockers[
                np.searchsorted(piece_ids[merge_pos], piece_ids[merge_pos])
            ]
        ]


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return an expression for a text's token ids. A Python UDF that is its only consumer gets them without a copy."""
    return block_udf(vocabulary.encode, "array<int>", BLOCK_BYTES)(to_utf8_bytes(text))


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each full text as `output_col`, replacing any existing column with that name.

    Null or empty text produces an empty list. Rows are encoded independently, so duplicates are preserved,
    other columns can hold any values, and empty input produces empty output.
    """
    return with_computed_column(docs_df, output_col, token_ids(text_col, vocabulary))


def decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each token id list as `output_col`, replacing any existing column with that name.

    The output is binary because a slice of ids may end mid-character. An empty list produces empty bytes; a list
    that is null, or contains a null or unknown id, produces null.
    """
    return with_computed_column(
        docs_df,
        output_col,
        block_udf(vocabulary.decode, "binary", block_size=1 << 19)(ids_col),
    )
