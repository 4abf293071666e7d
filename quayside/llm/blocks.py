"""Helpers for applying NumPy functions to a column in blocks of a few MB and converting ragged arrays to/from Arrow."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
)

BLOCK_SIZE = 2 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes. Null becomes empty, and invalid UTF-8 is replaced with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def block_udf(
    func: Callable[..., pa.Array], return_type: str, block_size: int = BLOCK_SIZE
) -> Callable[..., Column]:
    """Create a UDF that passes its arguments to `func` as Arrow arrays, one block of rows at a time.

    A block holds about `block_size` bytes or list items of the first argument and never splits a row, so task
    memory depends on the block size and the longest row rather than the partition size.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark passes multiple arguments as a tuple, but a single argument unwrapped.
            columns = batch if isinstance(batch, tuple) else (batch,)
            length_func = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            block_ids = (
                offsets(length_func(columns[0]).fill_null(0).to_numpy())[:-1]
                // block_size
            )
            for start, end in pairwise([*run_starts(block_ids), len(block_ids)]):
                yield func(*(column[start:end] for column in columns))

    return arrow_udf(process_batches, return_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is unpacked with a generator so Catalyst does not recompute it for each filter or function that uses it.
    """
    temp_col = f"record_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct_col)
    return (
        temp_df.drop(*temp_df.schema[temp_col].dataType.names)
        .select("*", inline(F.array(temp_col)))
        .drop(temp_col)
    )


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a single column, using `with_struct_fields` to avoid recomputing it."""
    return with_struct_fields(df, struct(value.alias(name)))


def items(array: pa.Array) -> list:
    """Convert a binary or string array to a Python list. Several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in the flattened array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, value) pairs and their counts. Both inputs must be in [0, 2^31)."""
    keys = np.sort(row_indices.astype(np.int64) << 32 | values)
    starts = run_starts(keys)
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )


def lists(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into `n_rows` lists by row index. `row_indices` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
