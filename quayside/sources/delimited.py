"""Parallel parsing of non-splittable CSV input, such as a member of a ZIP file.

The reader task only finds record boundaries, one block at a time. Any task can then extract columns from a block
with vectorized operations. The dialect matches the `csv` module: a quote opens a quoted section only at the start
of a field, a doubled quote inside that section is an escaped quote, and all other quotes are literal characters.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from typing import TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_CHARS = 1 << 20
# Spark rows must be under 2 GiB. In practice, only an unclosed quote causes a record to reach this limit.
MAX_RECORD_BYTES = 1 << 30
QUOTE, COMMA, RETURN, LINE_FEED = b'",\r\n'


def iter_record_blocks(
    text: TextIO, block_chars: int = BLOCK_CHARS
) -> Iterator[pa.StringArray]:
    """Yield non-empty blocks of unparsed, non-blank records, split on record boundaries.

    Every record, including the last, has a line terminator, so blocks from different inputs can be parsed together.
    """
    remainder = b""
    while new_bytes := text.read(
        max(block_chars, len(remainder))
    ).encode() or _missing_terminator(remainder):
        if len(data := remainder + new_bytes) > MAX_RECORD_BYTES:
            raise ValueError("A record does not end.")
        offsets = np.append(0, _find_unquoted_separators(data, b"\r\n") + 1)
        if len(block := _slice_records(data, offsets)):
            yield block
        remainder = data[offsets[-1] :]


def _missing_terminator(remainder: bytes) -> bytes:
    """Return the bytes that terminate a trailing partial record: a newline, preceded by a closing quote if needed."""
    if not remainder:
        return b""
    return b"\n" if len(_find_unquoted_separators(remainder + b"\n", b"\n")) else b'"\n'


def _find_unquoted_separators(data: bytes, separators: bytes) -> np.ndarray:
    """Return the byte offsets of separators outside quotes. `data` must start at a record boundary.

    An even-length run of quotes leaves the quote state unchanged. An odd-length run after a separator toggles it, and
    any other odd-length run resets it to unquoted. A byte is thus quoted if the toggle count since the last reset is odd.
    """
    byte_values = np.frombuffer(data, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) & 1 == 1]
    ]
    prev_bytes = byte_values[odd_run_offsets - 1]
    run_counts = np.arange(1, len(odd_run_offsets) + 1)
    is_toggle = (
        (odd_run_offsets == 0)
        | (prev_bytes == COMMA)
        | (prev_bytes == RETURN)
        | (prev_bytes == LINE_FEED)
    )
    in_quotes = (
        np.append(
            0, run_counts - np.maximum.accumulate(np.where(is_toggle, 0, run_counts))
        )
        & 1
    )
    separator_offsets = np.flatnonzero(
        np.logical_or.reduce([byte_values == separator for separator in separators])
    )
    return separator_offsets[
        in_quotes[np.searchsorted(odd_run_offsets, separator_offsets)] == 0
    ]


def _strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a zero-copy string array from the slices between consecutive offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _slice_records(data: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Split data into records at the offsets. Blank records are appended after the previous record's terminator."""
    lines = _strings_from_offsets(data, offsets)
    is_non_blank = pc.match_substring(lines, ",").to_numpy(zero_copy_only=False)
    for index in np.flatnonzero(
        ~is_non_blank & pc.not_equal(lines, "\n").to_numpy(zero_copy_only=False)
    ):
        is_non_blank[index] = any(map(str.strip, parse_record(lines[index].as_py())))
    return _strings_from_offsets(data, offsets[np.append(is_non_blank, True)])


def parse_record(record: str) -> list[str]:
    """Parse a single CSV record, such as a header, allowing fields as long as `MAX_RECORD_BYTES`."""
    csv.field_size_limit(MAX_RECORD_BYTES)
    return next(csv.reader(io.StringIO(record, newline="")), [])


def pick_columns(
    records: pa.Array, positions: Iterable[int | None]
) -> Iterator[pa.StringArray]:
    """Yield one column per field position from `iter_record_blocks` records. Missing fields are null."""
    lengths = pc.binary_length(records).to_numpy()
    data = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(records)], records), "")[0]
        .as_buffer()
        .to_pybytes()
    )
    byte_values = np.frombuffer(data + b"\n", np.uint8)
    field_ends = np.append(_find_unquoted_separators(data, b",\r\n"), len(data))
    quote_offsets = np.flatnonzero(byte_values == QUOTE)
    record_starts = lengths.cumsum() - lengths
    line_ends = np.flatnonzero(byte_values[field_ends] != COMMA)
    first_field = np.searchsorted(field_ends, record_starts)
    last_field = line_ends[np.searchsorted(line_ends, first_field)]
    for position in positions:
        if position is None:
            yield pa.nulls(len(records), pa.string())
            continue
        field = np.minimum(first_field + position, last_field)
        offsets = np.column_stack(
            [
                np.where(
                    field == first_field, record_starts, field_ends[field - 1] + 1
                ),
                field_ends[field],
            ]
        )
        quoted_rows = np.flatnonzero(
            (byte_values[offsets[:, 0]] == QUOTE)
            & (first_field + position <= last_field)
        )
        n_quotes = np.diff(np.searchsorted(quote_offsets, offsets[quoted_rows])).ravel()
        has_only_outer_quotes = (n_quotes == 2) & (
            byte_values[offsets[quoted_rows, 1] - 1] == QUOTE
        )
        offsets[quoted_rows[has_only_outer_quotes]] += 1, -1
        values = _strings_from_offsets(data, offsets.ravel()).take(
            pa.array(
                2 * np.arange(len(offsets)), mask=first_field + position > last_field
            )
        )
        yield _unescape_fields(values, quoted_rows[~has_only_outer_quotes])


def _unescape_fields(values: pa.StringArray, row_indices: np.ndarray) -> pa.StringArray:
    """Unescape the fields at the given indices, for the rare cases where stripping the outer quotes is not enough."""
    if not len(row_indices):
        return values
    unescaped = [
        parse_record(value)[0] for value in values.take(row_indices).to_pylist()
    ]
    return pc.replace_with_mask(
        values, np.isin(np.arange(len(values)), row_indices), pa.array(unescaped)
    )
