"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, create_df

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SYLLABLES = "ba de fi go hu ja ke li mo nu pa qui ra se ti vo wu xa ye zo é ß".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def create_numbered_documents(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every `CORPUS_SCHEMAS` table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def connect_corpus_db(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates, plus one whose name needs quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "a.b `c`")))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
