"""Queries that run each operator on a full corpus table and return a compact, verifiable result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Buffer, Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from quayside.llm import bpe, neighbours
from quayside.llm.blocks import block_udf, items, offsets, records, with_struct_fields
from quayside.llm.chat import (
    INSTRUCTION_TEMPLATE,
    audit_conversations,
    render_conversations,
    with_loss_mask,
)
from quayside.llm.decontamination import find_contamination
from quayside.llm.filter_audit import (
    audit_filters,
    common_failure_conditions,
    compute_text_signals,
)
from quayside.llm.html_text import extract_text
from quayside.llm.licenses import LICENSE_NAMES, scan_licenses
from quayside.llm.minhash import MinMaxHash, find_minhash_groups
from quayside.llm.prefix_trie import build_conversation_steps, build_prefix_trie
from quayside.llm.quality import QualityModel, fit_quality, score_quality
from quayside.llm.sharding import assign_shards
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.tables import read_corpus
from quayside.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from quayside.llm.training import held_out

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
N_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
N_NEIGHBOURS, QUERY_EVERY = 20, 20


def get_rank_file_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the multilingual BPE rank file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents in `data_dir`, excluding held-out labels."""
    return fit_toxicity(
        read_corpus(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the documents in `data_dir`, excluding held-out labels.

    Text length is the only metadata feature, so the model cannot favour a language or a source.
    """
    return fit_quality(
        read_corpus(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
        [length("text")],
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~held_out())


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    predicted = (col(score_col) >= threshold).cast("int")
    return [
        col("doc_id"),
        held_out().alias("held_out"),
        col(score_col).alias("score"),
        predicted.alias("predicted"),
    ]


def with_token_digests(
    docs: DataFrame, vocabulary: bpe.Vocabulary, keep_ids: bool = True
) -> DataFrame:
    """Add `n_tokens` and SHA-256 digests of the token ids (32-bit, little-endian) and of the decoded bytes.

    Also adds `token_ids` if `keep_ids` is set. Encoding, decoding and hashing run in the same Python worker,
    so the ids are only sent back to the JVM in that case.
    """

    def compute_digests(ids: pa.ListArray) -> pa.StructArray:
        lengths = ids.value_lengths().to_numpy()
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        return records(
            n_tokens=lengths.astype("int64"),
            ids_sha256=_sha256_digests(
                flat_ids[start:end] for start, end in pairwise(offsets(lengths))
            ),
            decoded_sha256=_sha256_digests(items(vocabulary.decode(ids))),
            **({"token_ids": ids} if keep_ids else {}),
        )

    schema = (
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        + ", token_ids array<int>" * keep_ids
    )
    return with_struct_fields(
        docs,
        block_udf(compute_digests, schema, block_size=1 << 19)(
            bpe.token_ids("text", vocabulary)
        ),
    )


def _sha256_digests(buffers: Iterable[Buffer]) -> pa.Array:
    return pa.array([hashlib.sha256(buffer).hexdigest() for buffer in buffers])


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = bpe.Vocabulary.load(get_rank_file_path(tokenizer_dir))
    digests = with_token_digests(
        read_corpus(spark, data_dir, "documents"), vocabulary, keep_ids=False
    )
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, held-out flag and matched words."""
    scored = score_toxicity(
        read_corpus(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns("toxicity", TOXIC_FROM),
        array_join("toxic_words", ",").alias("matched_words"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    scored = score_quality(
        read_corpus(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select(_prediction_columns("quality", GOOD_FROM))


def compute_conversation_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render, tokenize and loss-mask full conversations, then return digests of the decoded content."""
    vocabulary = bpe.Vocabulary.load(
        get_rank_file_path(tokenizer_dir), INSTRUCTION_TEMPLATE.controls()
    )
    return audit_conversations(
        with_loss_mask(render_conversations(turns, learn_stop=False), vocabulary),
        vocabulary,
    )


def chat_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each conversation through the chat format and hash its turns and the text its loss mask selects."""
    return compute_conversation_digests(
        read_corpus(spark, data_dir, "conversations"), tokenizer_dir
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 byte-balanced shards, clustered by language, source and length."""
    assignment = assign_shards(
        read_corpus(spark, data_dir, "documents"), SHARD_DIMENSIONS, N_SHARDS
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignment.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with the recall measured in tuning."""
    index = neighbours.build_index(
        neighbours.select_valid_vectors(read_corpus(spark, data_dir, "embeddings"))
    )
    queries = index.rows.filter(col("id") % QUERY_EVERY == 0).drop("lists")
    probing = neighbours.tune_probing(index, queries, N_NEIGHBOURS)
    return neighbours.search(index, queries, N_NEIGHBOURS, probing).withColumn(
        "tuning_recall", lit(probing.recall)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    overlap = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document names one of four common licenses, all matched licenses and the best match score."""

    def join_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    names = [template.text for template in LICENSE_NAMES]
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    positions = flatten("named.places")
    return scanned.withColumn(
        "named", F.filter("matches", lambda match: match["template"].isin(names))
    ).select(
        "doc_id",
        "n_words",
        size(positions).cast("bigint").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        join_labels("named").alias("base_labels"),
        join_labels("matches").alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on four-word shingles."""
    return find_minhash_groups(
        read_corpus(spark, data_dir, "documents"), MinMaxHash(shingle_words=4)
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversation prefix trie, with the number of characters a prefix cache would save under each node."""
    return build_prefix_trie(
        build_conversation_steps(read_corpus(spark, data_dir, "conversations"))
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents and lost labels per language at each step of all 120 orderings of five common filters."""
    signals = compute_text_signals(
        read_corpus(spark, data_dir, "documents"), part=col("lang")
    )
    label_flags = (
        bool_or(col(label) == 1).alias(label) for label in ("quality", "toxic")
    )
    labels = (
        read_corpus(spark, data_dir, "labels")
        .groupBy(col("doc_id").alias("id"))
        .agg(*label_flags)
    )
    losses = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    return audit_filters(
        signals.join(labels, "id", "left"),
        common_failure_conditions(),
        col("part"),
        losses,
    )


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part,
        concat(if(len(words) < 100, 'A', ''), if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', ''),
            if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
            if(min(doc_id) OVER (PARTITION BY whole) < doc_id, 'E', '')) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts),
orders AS (
    WITH RECURSIVE grown(filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter FROM (SELECT *, unnest(['A', 'B', 'C', 'D', 'E']) AS letter FROM grown)
        WHERE NOT contains(filter_order, letter))
    SELECT list(filter_order) AS all_orders FROM grown WHERE length(filter_order) = 5),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS fails_here,
        translate(fails, left(filter_order, step - 1), '') <> fails AS failed_before
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS step
        FROM (SELECT *, unnest((FROM orders)) AS filter_order FROM judged))),
counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT fails_here AND NOT failed_before) AS kept,
        count(*) FILTER (fails_here AND NOT failed_before) AS removed,
        count(*) FILTER (fails_here AND failed_before) AS redundant,
        count(*) FILTER (fails = letter) AS unique_fails,
        count(*) FILTER (fails_here AND NOT failed_before AND good) AS good_lost,
        count(*) FILTER (fails_here AND NOT failed_before AND toxic) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_DOCUMENT_WORDS_SQL = f"""
texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
runs AS MATERIALIZED (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH {_DOCUMENT_WORDS_SQL},
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, words[start + 1 : start + 10] AS phrase
    FROM (SELECT *, unnest(range(greatest(len(words) - 9, 1))) AS start FROM items WHERE len(words) > 0)),
openings AS (
    SELECT row_no, place, run[1 : width] AS phrase
    FROM runs JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON len(run) >= width),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (
        SELECT row_no, item, unnest(range(place, place + len(phrase))) AS hit
        FROM openings JOIN windows USING (phrase))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""
