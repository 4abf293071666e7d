"""Test the filtered similarity join against a brute-force comparison of every block with every template."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from quayside.llm.licenses import LICENSE_NAMES, LicenseTemplate, scan_licenses
from tests.llm.support import (
    alphanumeric_words,
    documents,
    collect_by_doc_id,
    create_numbered_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset


def reference_matches(
    text: str | None, templates: list[LicenseTemplate], stride: int
) -> list[tuple]:
    words, matches = alphanumeric_words(text), []
    for start in range(0, len(words), stride):
        for template in templates:
            template_words = alphanumeric_words(template.text)
            containment = len(
                set(template_words) & set(words[start : start + 2 * stride])
            ) / len(set(template_words))
            offsets = [
                i
                for i in range(start, start + stride)
                if words[i : i + len(template_words)] == template_words
            ]
            if (
                offsets
                if template.threshold is None
                else containment >= template.threshold
            ):
                reported_offsets = offsets if template.threshold is None else []
                matches.append(
                    (
                        template.text,
                        template.label,
                        start,
                        containment,
                        reported_offsets,
                    )
                )
    return sorted(matches)


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(0)

    def sample_words(count: int) -> str:
        return " ".join(rng.choices("abcdefghijklmnop", weights=range(1, 17), k=count))

    templates = [
        LicenseTemplate(
            f"set {n}",
            sample_words(rng.randrange(3, 9)),
            rng.choice([0.5, 0.7, 0.9, 1]),
        )
        for n in range(10)
    ]
    templates += [
        LicenseTemplate(f"phrase {n}", sample_words(2 + n % 2)) for n in range(4)
    ] + [LicenseTemplate("twice", "p o p o")]
    texts = [
        None,
        "",
        "p o p o p o",
        *(sample_words(rng.randrange(60)) for _ in range(80)),
    ]
    scanned_df = scan_licenses(
        add_conflicting_columns(
            create_numbered_documents(spark, texts), "row", "id", "matches", "blocks"
        ),
        templates,
        stride=8,
    )
    actual = [
        [tuple(match.values()) for match in matches]
        for matches in collect_by_doc_id(scanned_df, "matches")
    ]
    assert actual == [reference_matches(text, templates, 8) for text in texts]


def test_detects_reworded_notice_at_end_of_long_text(spark):
    notice = (
        "Permission is hereby granted, without charge, to anyone obtaining a copy of this\n * software and its "
        "associated documentation files, to deal in the Software"
    )
    rows = [
        (None, f"{generate_text(1, 30_000)} {notice}"),
        (1, "the license of MIT"),
        (2, "CC-BY-SA"),
        (2, "CC-BY-SA"),
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    labels_df = scanned_df.selectExpr(
        "doc_id", "array_join(array_distinct(matches.label), ' ')"
    )
    assert to_multiset(labels_df.collect()) == to_multiset(
        [(None, "mit-text"), (1, ""), (2, "cc-by cc-by-sa"), (2, "cc-by cc-by-sa")]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "templates",
    [[], [LicenseTemplate("none", "...")], [LicenseTemplate("long", "word " * 49)]],
)
def test_rejects_empty_or_oversized_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), templates)


def test_license_mentions_counts_every_named_license(spark, sample_dir):
    def build_expected_row(doc: dict) -> tuple:
        matches = reference_matches(doc["text"], LICENSE_NAMES, 48)
        offsets = [offset for match in matches for offset in match[-1]]
        labels = ",".join(sorted({match[1] for match in matches}))
        n_words = len(alphanumeric_words(doc["text"]))
        return (
            doc["doc_id"],
            n_words,
            len(offsets),
            min(offsets, default=None),
            max(offsets, default=None),
            labels,
        )

    rows = queries.license_mentions(spark, sample_dir).collect()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert to_multiset([row[:6] for row in rows]) == to_multiset(
        list(map(build_expected_row, docs))
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
    assert "cc-by,cc-by-nc" in {row.labels for row in rows}
