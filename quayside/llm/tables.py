"""Reader for the corpus tables, each stored as a Parquet file or directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic
benchmark      item_id, text
pages          page_id, url, html
conversations  conv_id, turn, role, text
embeddings     vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema, since vector and id widths vary and columns may be added."""
    return spark.read.parquet(table_path(data_dir, table_name))
