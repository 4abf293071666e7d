"""End-to-end pipeline tests on a synthetic corpus with toxic, low-quality, duplicate and contaminated documents."""

from __future__ import annotations

import re
import zlib

import pytest

import corpus_pipeline
from quayside.llm import queries
from quayside.llm.bpe import Vocabulary, decode
from quayside.llm.tables import read_corpus
from tests.llm.support import (
    create_numbered_documents,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset

BENCHMARK_PASSAGE = "Which of these ten words was asked in the hidden exam question"
CLEAN_DOCS = {n: generate_text(n, 40 + n) for n in range(200)} | {
    200: generate_text(200, 20_000),
    201: None,
}
TOXIC_DOCS = {
    n: f"{generate_text(n)} nitwit {generate_text(-n, 5)} dullard"
    for n in range(300, 340)
}
LOW_QUALITY_DOCS = {n: generate_text(n).replace(" ", "### ") for n in range(400, 440)}
DUPLICATE_DOCS = {500: CLEAN_DOCS[1], 501: CLEAN_DOCS[200] + " more", 502: ""}
CONTAMINATED_DOCS = {
    600: f"{generate_text(600)} ({BENCHMARK_PASSAGE}?) {generate_text(601)}",
    602: BENCHMARK_PASSAGE,
}


def document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, None, "web", text and len(text) or None


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    texts = (
        CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    rows = [
        document(*pair)
        for pair in (*texts.items(), (7, CLEAN_DOCS[7]), (None, generate_text(700)))
    ]
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in texts
        if n % 3
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=labels,
        benchmark=[(1, BENCHMARK_PASSAGE)],
    )


@pytest.fixture
def computed_frames(spark, monkeypatch) -> list:
    """Record every DataFrame that is collected, checkpointed or written during a test."""
    recorded_dfs, df_class = [], type(spark.range(0))

    def record_calls(action):
        def wrapper(df, *args):
            recorded_dfs.append(df)
            return action(df, *args)

        return wrapper

    for name in ("collect", "toArrow", "checkpoint"):
        monkeypatch.setattr(df_class, name, record_calls(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(record_calls(df_class.write.fget)))
    return recorded_dfs


def workers_per_task(plan, parent_workers: int = 0) -> int:
    """Return the maximum number of Python operators chained without an exchange, as each needs its own worker."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return workers_per_task(plan.initialPlan())
    workers = (
        0
        if "Exchange" in name
        else parent_workers + bool(re.search("Python|InArrow|InPandas", name))
    )
    return max(
        [
            workers,
            *(
                workers_per_task(children.apply(index), workers)
                for index in range(children.size())
            ),
        ]
    )


def test_each_stage_removes_only_targeted_content(spark, corpus_dir, tmp_path):
    conflicting_columns = (
        "row",
        "toxicity",
        "quality",
        "identity",
        "spans",
        "n_hit",
        "token_ids",
    )
    docs_df = input_df = add_conflicting_columns(
        read_corpus(spark, corpus_dir, "documents"), *conflicting_columns
    )
    decontaminated_text = CONTAMINATED_DOCS[600].replace(BENCHMARK_PASSAGE, "")
    expected_changes = [
        (TOXIC_DOCS, {}),
        (LOW_QUALITY_DOCS, {}),
        (DUPLICATE_DOCS | {7: CLEAN_DOCS[7]}, {}),
        (CONTAMINATED_DOCS, {600: decontaminated_text}),
    ]
    for (name, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        before = to_multiset(docs_df.collect())
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        removed, added = (
            to_multiset([document(*pair) + ("extra",) * 8 for pair in texts.items()])
            for texts in change
        )
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(docs_df.collect()) == before - removed + added, name

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    decoded = to_multiset(
        decode(encoded_df, Vocabulary.load(queries.get_rank_file_path())),
        "doc_id",
        "decoded",
    )
    assert decoded == to_multiset(
        [(row.doc_id, (row.text or "").encode()) for row in docs_df.collect()]
    )


def test_decontamination_removes_nested_passages_without_length_column(
    spark, corpus_dir
):
    nested_passage = BENCHMARK_PASSAGE
    for _ in range(2):
        nested_passage = BENCHMARK_PASSAGE.replace(" was ", f" was {nested_passage} ")
    decontaminated_df = corpus_pipeline.cut_benchmark_passages(
        spark,
        create_numbered_documents(
            spark, [f"a {nested_passage} b", nested_passage, "c"]
        ),
        corpus_dir,
    )
    assert to_multiset(decontaminated_df) == to_multiset([(0, "a  b"), (2, "c")])


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, corpus_dir, tmp_path, query
):
    docs, labels = (
        read_corpus(spark, corpus_dir, name).collect()
        for name in ("documents", "labels")
    )
    modified_docs = [
        (doc_id, text, f"lang {doc_id}", f"source {doc_id}", n_chars)
        for doc_id, text, *_, n_chars in docs
    ]
    flipped_labels = [
        (n, *(label ^ (zlib.crc32(b"%d" % n) % 5 == 0) for label in doc_labels))
        for n, *doc_labels in labels
    ]
    modified_dir = write_corpus(
        tmp_path, documents=modified_docs, labels=flipped_labels
    )
    assert to_multiset(flipped_labels) != to_multiset(labels) and to_multiset(
        query(spark, modified_dir)
    ) == to_multiset(query(spark, corpus_dir))


def test_each_task_uses_at_most_one_python_worker(spark, corpus_dir, computed_frames):
    corpus_pipeline.run(spark, corpus_dir)
    assert (
        max(
            workers_per_task(df._jdf.queryExecution().executedPlan())
            for df in computed_frames
        )
        == 1
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.collect() == [] and {"doc_id", "token_ids", "n_tokens"} <= set(
        result_df.columns
    )
