"""Detect licenses with an exact set-similarity join between text blocks and license templates.

A block matches a template if it contains enough of the template's distinct words. Words are sorted by document
frequency across the corpus, rarest first. A matching pair must share a word in the prefixes of both sets, so only
prefixes are joined; length and positional filters (Xiao et al., 2008) prune candidate pairs before verification.
The templates are broadcast, so blocks are never shuffled by word and common words cannot cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from quayside.llm.blocks import (
    block_udf,
    count_pairs,
    items,
    lists,
    records,
    to_utf8_bytes,
    with_struct_fields,
)
from quayside.llm.words import positions_in, split_words
from quayside.session import materialize

BLOCK_STRIDE = 48
MAX_TEMPLATE_WORDS = 500_000
MATCH_TYPE = "struct<template string, label string, block_start bigint, containment double, places array<bigint>>"


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. Without a `threshold`, its words must match as a contiguous phrase."""

    label: str
    text: str
    threshold: float | None = None


# The names of common licenses.
LICENSE_NAMES = (
    LicenseTemplate("gpl", "gnu general public license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("mit", "mit license"),
)
# Additional names, and distinctive sentences from public license texts and standard notices.
LICENSE_NOTICES = (
    LicenseTemplate("agpl", "gnu affero general public license"),
    LicenseTemplate("lgpl", "gnu lesser general public license"),
    LicenseTemplate("mpl", "mozilla public license"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
    LicenseTemplate("cc-by-nd", "cc by nd"),
    LicenseTemplate("cc-by-sa", "cc by sa"),
    LicenseTemplate("rights-reserved", "all rights reserved"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License.",
        0.8,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.85,
    ),
    LicenseTemplate(
        "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        0.9,
    ),
    LicenseTemplate(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.8,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.95,
    ),
    LicenseTemplate(
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        0.8,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.95,
    ),
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
    stride: int = BLOCK_STRIDE,
) -> DataFrame:
    """Return one row per document with its id, `n_words` and a sorted array of template `matches`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A block starts
    every `stride` words and is two strides long, so any passage of up to one stride is fully contained in some
    block; templates must not exceed one stride. Each match has the `template` text, `label`, `block_start`,
    `containment` and, for phrases, the start positions (`places`). Each occurrence appears in exactly one match.

    Null and empty texts have no words and no matches. Texts are scanned in full regardless of length. Duplicate
    rows and null ids each get their own output row. Other columns are ignored, and an empty input returns no rows.
    """
    words = split_words([template.text.encode() for template in templates])
    if not templates or not all(0 < count <= stride for count in words.counts()):
        raise ValueError(f"There must be templates, each of 1 to {stride} words.")
    if len(words.ids) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates are broadcast; scan for at most {MAX_TEMPLATE_WORDS} words of them at a time."
        )
    rarest_first = _sort_by_document_frequency(
        docs_df.select(to_utf8_bytes(text_col).alias("text")), words.vocabulary
    )
    sequences = np.split(np.argsort(rarest_first)[words.ids], words.bounds[1:-1])
    prefix_index = _build_prefix_index(templates, sequences)

    split_batch = partial(
        _split_into_blocks,
        tokens=words.vocabulary.take(rarest_first),
        indexed=prefix_index["token"].to_numpy(),
        stride=stride,
    )
    split_udf = block_udf(
        split_batch,
        "n_words bigint, blocks array<struct<block_start bigint, words array<int>>>",
    )
    tokenized_df = with_struct_fields(
        docs_df.select(col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")),
        split_udf("text"),
    )
    tokenized_df = materialize(
        tokenized_df.select(
            "id", "n_words", "blocks", monotonically_increasing_id().alias("row")
        )
    )
    matches_df = _match_blocks(
        tokenized_df.select("row", inline("blocks")),
        docs_df.sparkSession.createDataFrame(prefix_index),
        stride,
    )
    doc_matches_df = matches_df.groupBy("row").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    matches_or_empty = coalesce("matches", array().cast(f"array<{MATCH_TYPE}>"))
    return tokenized_df.join(doc_matches_df, "row", "left").select(
        col("id").alias(id_col), "n_words", matches_or_empty.alias("matches")
    )


def _sort_by_document_frequency(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return vocabulary indices sorted by ascending document frequency.

    Only template words are counted, since no other word can contribute to an overlap.
    """

    def get_distinct_tokens(batch: pa.Array) -> pa.ListArray:
        words = split_words(items(batch))
        token_ids = positions_in(words.vocabulary, vocabulary)[words.ids]
        doc_indices, token_ids, _ = count_pairs(
            words.texts()[token_ids >= 0], token_ids[token_ids >= 0]
        )
        return lists(doc_indices, token_ids.astype(np.int32), len(batch))

    tokens_df = texts.select(
        explode(block_udf(get_distinct_tokens, "array<int>")("text")).alias("token")
    )
    doc_frequency = dict(tokens_df.groupBy("token").count().collect())
    return np.argsort(
        [doc_frequency.get(token, 0) for token in range(len(vocabulary))], kind="stable"
    )


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], sequences: list[np.ndarray]
) -> pa.Table:
    """Build one row per token in each template's prefix: all but the last `min_overlap` - 1 of its sorted tokens."""
    rows = []
    for template, sequence in dict(zip(templates, sequences)).items():
        tokens = np.unique(sequence).astype(np.int32)
        threshold = 1.0 if template.threshold is None else template.threshold
        if not 0 < threshold <= 1:
            raise ValueError("A threshold must be above 0 and at most 1.")
        min_overlap = math.ceil(round(threshold * len(tokens), 9))
        phrase = sequence[: len(sequence) if template.threshold is None else 0].astype(
            np.int32
        )
        template_fields = {
            "template": template.text,
            "label": template.label,
            "wanted": tokens,
            "needed": min_overlap,
        }
        prefix = enumerate(tokens[: len(tokens) - min_overlap + 1])
        rows += [
            template_fields | {"phrase": phrase, "token": token, "wanted_at": position}
            for position, token in prefix
        ]
    return pa.Table.from_pylist(rows)


def _split_into_blocks(
    texts: pa.Array, tokens: pa.Array, indexed: np.ndarray, stride: int
) -> pa.StructArray:
    """Split each text into overlapping blocks, encoding words as indices into `tokens`, or -1 if out of vocabulary.

    Blocks without any `indexed` token are dropped because they cannot match in the join.
    """
    words = split_words(items(texts))
    token_ids = positions_in(words.vocabulary, tokens)
    indexed_positions = np.flatnonzero(np.isin(token_ids, indexed)[words.ids])
    doc_indices = words.text_of(indexed_positions)
    block_indices = (indexed_positions - words.bounds[doc_indices]) // stride
    doc_indices, block_indices, _ = count_pairs(
        np.tile(doc_indices, 2),
        np.append(block_indices, np.maximum(block_indices - 1, 0)),
    )
    word_positions = (words.bounds[doc_indices] + block_indices * stride)[
        :, None
    ] + np.arange(2 * stride)
    in_bounds = word_positions < words.bounds[doc_indices + 1, None]
    block_tokens = lists(
        np.nonzero(in_bounds)[0],
        token_ids[words.ids[word_positions[in_bounds]]],
        len(doc_indices),
    )
    blocks = records(block_start=block_indices * stride, words=block_tokens)
    return records(
        n_words=words.counts(), blocks=lists(doc_indices, blocks, len(texts))
    )


def _match_blocks(blocks_df: DataFrame, index_df: DataFrame, stride: int) -> DataFrame:
    """Return (row, match) pairs. Each block-template pair is verified only on its rarest shared token to avoid duplicates."""
    block_tokens = col("held")
    template_tokens = col("wanted")
    min_overlap = col("needed")
    phrase = col("phrase")
    token_sets_df = blocks_df.withColumn(
        "held", sort_array(array_remove(array_distinct("words"), -1))
    )
    global_min_overlap = index_df.agg(F.min("needed")).scalar()
    prefix = F.slice(
        block_tokens,
        1,
        greatest(size(block_tokens) - global_min_overlap + 1, lit(0)).cast("int"),
    )
    length_filter = size(block_tokens) >= min_overlap
    positional_filter = (
        least(
            size(block_tokens) - col("held_at"),
            size(template_tokens) - col("wanted_at"),
        )
        >= min_overlap
    )
    candidates_df = (
        token_sets_df.select("*", posexplode(prefix).alias("held_at", "token"))
        .join(broadcast(index_df), "token")
        .filter(length_filter & positional_filter)
    )

    def is_phrase_start(position: Column) -> Column:
        return (size(phrase) > 0) & (
            F.slice("words", position + 1, size(phrase)) == phrase
        )

    overlap = array_intersect(block_tokens, template_tokens)
    phrase_starts = F.filter(F.sequence(lit(0), lit(stride - 1)), is_phrase_start)
    verified_df = candidates_df.filter(
        (size(overlap) >= min_overlap) & (array_min(overlap) == col("token"))
    ).withColumns(
        {
            "containment": size(overlap) / size(template_tokens),
            "places": transform(
                phrase_starts, lambda position: col("block_start") + position
            ),
        }
    )
    match = struct("template", "label", "block_start", "containment", "places")
    return verified_df.filter((size(phrase) == 0) | (size("places") > 0)).select(
        "row", match.alias("match")
    )
