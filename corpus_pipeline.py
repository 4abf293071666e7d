"""Build training tokens from raw documents: filter by toxicity and quality, deduplicate, decontaminate, tokenize.

Each stage takes a Spark session, the output of the previous stage, and the directory of corpus tables, from
which it reads its training or benchmark data. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from quayside.llm import queries
from quayside.llm.bpe import Vocabulary
from quayside.llm.decontamination import remove_contamination
from quayside.llm.quality import score_quality
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.tables import read_corpus
from quayside.llm.toxicity import score_toxicity
from quayside.session import get_session, work_folder


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all columns, so columns added later cannot overwrite the originals."""
    return docs.select("text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Texts are scored without truncation.

    Null and empty texts are kept, and duplicates get the same result. Extra columns and empty inputs pass through.
    """
    scored = score_toxicity(
        _pack_rows(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.filter(col("toxicity") < queries.TOXIC_FROM).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Texts are scored without truncation.

    Null texts are scored as empty, and duplicates get the same result. Extra columns and empty inputs pass through.
    """
    scored = score_quality(_pack_rows(docs), queries.train_quality_model(spark, sf_dir))
    return scored.filter(col("quality") >= queries.GOOD_FROM).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id per SimHash group. Texts are hashed in full.

    Null and blank texts form one group, null ids sort last, and exact duplicates are reduced to one row. Extra
    columns and empty inputs pass through.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from texts of any length, dropping documents that contain nothing else.

    `n_chars`, if present, is recomputed for modified texts. Uncontaminated rows are unchanged, including null
    texts, empty texts and duplicates. Extra columns and empty inputs pass through.
    """
    cleaned = remove_contamination(
        _pack_rows(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    row = col("row").withField("text", col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        n_chars = when(col("cleaned"), length("text").cast(n_chars_type)).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        cleaned.filter("NOT cleaned OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, the token count, and digests of the ids and the decoded text.

    Null and empty texts have no tokens, long texts are not truncated, and duplicate rows are kept. Existing columns
    with the same names as the output columns are overwritten. An empty input returns no rows.
    """
    return queries.with_token_digests(
        docs, Vocabulary.load(queries.get_rank_file_path())
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir` and return the output of the last stage.

    Each result is written as Parquet to `<output_dir>/<stage>`, which must not exist yet, and read back from there.
    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    base_dir = output_dir or work_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.tables, arguments.output)
