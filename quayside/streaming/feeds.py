"""Streaming jobs for detail lines and ZIP archives.

Sums are additive, so each micro-batch is aggregated and merged into the affected monthly partitions. The
table's commit records the micro-batch ID, which makes replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from quayside.operators.ingest import to_chapter_lines, is_feed, with_string_keys
from quayside.operators.labels import with_country_name
from quayside.operators.reconcile import national_totals, open_gaps
from quayside.plans.extract import plan_extraction, stage_batches
from quayside.plans.feeds import (
    DIGEST_SCHEMA,
    digest_archives,
    feeds_from_digest,
    merge_digests,
)
from quayside.schemas import TOTAL_EXPORTS
from quayside.session import run_concurrently, materialize
from quayside.sources.archives import (
    find_empty_archives,
    quarantine_archives,
    stream_archives,
    unpack,
    validate_archives,
)
from quayside.sources.files import partition_by_size, many_files_per_task
from quayside.sources.store import Warehouse
from quayside.sources.versioned import VersionedTable
from quayside.streaming.runner import run_available_now, run_aggregate_available_now

KEY_SCHEMA = "archive_year int, ym int, chapter bigint, country_code string"
ROLLUP_SCHEMA = f"{KEY_SCHEMA}, province string, line_count bigint, value_cad bigint"
RESIDUAL_SCHEMA = f"{KEY_SCHEMA}, total_lines bigint, total_exports bigint, domestic_exports bigint, residual bigint"
GAP_SCHEMA = "archive_year int, trade_type string, date string, detail_total bigint, ref_total bigint, gap_cad bigint"


def update_import_totals(
    import_lines: DataFrame, countries: DataFrame, job_dir: str
) -> DataFrame:
    """Update running import totals at the fact table grain and return them with partner names."""
    measures = {"line_count": lit(1), "value_cad": col("value_cad")}
    totals_df = _update_running_totals(
        to_chapter_lines(import_lines), measures, ROLLUP_SCHEMA, job_dir
    )
    return with_country_name(totals_df, countries).select(
        "archive_year",
        "date",
        "hs2",
        "country_code",
        "country_name",
        "province",
        *measures,
    )


def update_reexport_residuals(export_lines: DataFrame, job_dir: str) -> DataFrame:
    """Update and return re-export residuals from a stream of total and domestic export lines.

    A key with only domestic lines is stored but excluded from the result until its total export lines arrive.
    """
    is_total = is_feed(TOTAL_EXPORTS)
    value = col("value_cad")
    total = when(is_total, value).otherwise(0)
    domestic = when(is_total, 0).otherwise(value)
    measures = {
        "total_lines": is_total.cast("int"),
        "total_exports": total,
        "domestic_exports": domestic,
        "residual": total - domestic,
    }
    totals_df = _update_running_totals(
        to_chapter_lines(export_lines), measures, RESIDUAL_SCHEMA, job_dir
    )
    return totals_df.filter(col("total_lines") > 0).drop("total_lines")


def _update_running_totals(
    lines: DataFrame, measures: dict[str, Column], schema: str, job_dir: str
) -> DataFrame:
    """Add each micro-batch's measures to a table keyed by the non-measure columns of `schema`."""
    table = VersionedTable(lines.sparkSession, f"{job_dir}/sums", schema, "ym")
    keys = [name for name in StructType.fromDDL(schema).names if name not in measures]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(*(F.sum(name).alias(name) for name in measures))

    amounts_df = lines.select(
        *keys, *(measure.alias(name) for name, measure in measures.items())
    )
    run_available_now(
        amounts_df,
        job_dir,
        lambda df, batch_id: table.fold(
            materialize(aggregate(df)), aggregate, batch_id
        ),
    )
    return with_string_keys(table.read())


def update_reconciliation_gaps(
    lines: DataFrame, controls: DataFrame, job_dir: str
) -> DataFrame:
    """Update and return the months whose detail and control totals do not match.

    There are only two totals per month and trade flow, so they fit in Spark's streaming state store.
    """
    gaps_table = VersionedTable(lines.sparkSession, f"{job_dir}/open_gaps", GAP_SCHEMA)

    def process_batch(totals_df: DataFrame, _: int) -> None:
        gaps_table.replace(open_gaps(totals_df))

    run_aggregate_available_now(
        national_totals(lines, controls), job_dir, process_batch
    )
    return gaps_table.read()


def follow_archives(inbox: str, warehouse: Warehouse, job_dir: str) -> None:
    """Incrementally update the staged batches as each year's archives arrive in `inbox`.

    Each archive is opened once. Its digest is merged with the others for its year, and that year is restaged
    from the digests, because a new archive can change any of its totals, residuals and names. The stream
    skips empty files, so they are found by a separate listing and quarantined.
    """
    # There are few year partitions, so each merge task can write its output directly without another shuffle.
    digests = VersionedTable(
        warehouse.spark, f"{job_dir}/digests", DIGEST_SCHEMA, "archive_year"
    ).without_rebalance()

    def process_batch(archives_df: DataFrame, batch_id: int) -> None:
        digest_df = digest_archives(
            partition_by_size(warehouse.spark, archives_df.toArrow())
        )
        without_bytes_df = digest_df.withColumn("zip_bytes", lit(None).cast("binary"))
        affected_parts, _ = run_concurrently(
            warehouse.spark,
            lambda: digests.fold(without_bytes_df, merge_digests, batch_id),
            lambda: quarantine_archives(digest_df, warehouse.quarantine),
        )
        feeds = feeds_from_digest(digests.read(affected_parts))
        years = plan_extraction(feeds, None).staged_years
        stage_batches(feeds.of_years(years), warehouse, years)

    with many_files_per_task(warehouse.spark):
        run_available_now(
            stream_archives(warehouse.spark, inbox), job_dir, process_batch
        )
    quarantine_archives(
        validate_archives(unpack(find_empty_archives(warehouse.spark, inbox))),
        warehouse.quarantine,
    )
