"""Analyze how batches revise the store: merge previews, change history and stale row detection.

`facts` holds the stored facts and `batches` holds the batch rows returned by `read_batches`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    regexp_extract,
    row_number,
    struct,
    substring,
    when,
)

from quayside.functions.codes import province_bucket
from quayside.functions.money import sum_dollars
from quayside.functions.months import year_of
from quayside.operators.common import flow_sums, is_flow, join_null_safe
from quayside.operators.upsert import (
    MERGE_KEY,
    as_baseline_rows,
    is_legacy_row,
    with_merge_key,
)
from quayside.schemas import (
    BATCH_COLUMNS,
    BATCH_ORDER,
    EXPORT,
    FACT_COLUMNS,
    FACT_KEY,
    IMPORT,
)
from quayside.session import materialize

# A batch with `_2025_imp_` in its name restates all of that year's imports.
RESTATEMENT_PATTERN = r"_(\d{4})_(imp|exp)_"


def run_day() -> Column:
    """Extract the run date from the batch name prefix."""
    return substring("batch_name", 1, len("YYYY-MM-DD")).alias("run_day")


def _union_with_merge_key(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Union stored and batch rows and add the merge key. Stored rows have a null `batch_name`."""
    return with_merge_key(
        as_baseline_rows(facts).unionByName(batches.select(*BATCH_COLUMNS))
    )


def _filter_affected_months(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Keep stored rows that a batch could affect. The broadcast side has only one row per month and flow."""
    affected_months = batches.select("date", "trade_type").distinct()
    return facts.join(broadcast(affected_months), ["date", "trade_type"], "left_semi")


def preview_merge_impact(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Dry-run a merge and summarize the changes for each month and flow in the batches."""
    is_stored = col("batch_name").isNull()
    stored, staged = col("stored"), col("staged")
    values_by_key = (
        _union_with_merge_key(_filter_affected_months(facts, batches), batches)
        .groupBy(*MERGE_KEY)
        .agg(
            F.max(when(is_stored, col("value_cad"))).alias("stored"),
            max_by("value_cad", when(~is_stored, struct(*BATCH_ORDER))).alias("staged"),
        )
    )
    monthly_impact = values_by_key.groupBy("date", "trade_type").agg(
        count_if(stored.isNull()).alias("added_keys"),
        count_if(staged != stored).alias("revised_keys"),
        count_if(staged == stored).alias("unchanged_keys"),
        sum_dollars(stored).alias("value_before"),
        sum_dollars(coalesce(staged, stored)).alias("value_after"),
    )
    return monthly_impact.withColumn(
        "value_change", col("value_after") - col("value_before")
    )


def build_value_history(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of every staged key. Each version is valid until a batch changes its value.

    Rows are first deduplicated by key and batch, so each window partition has at most one row per batch.
    """
    batch_values = (
        _union_with_merge_key(_filter_affected_months(facts, batches), batches)
        .groupBy(*MERGE_KEY, "batch_name")
        .agg(F.max(struct("row_no", "country_name", "value_cad")).alias("last_row"))
        .select(*MERGE_KEY, "batch_name", "last_row.country_name", "last_row.value_cad")
    )
    key_window = Window.partitionBy(*MERGE_KEY).orderBy("batch_name")
    next_batch = lead("batch_name").over(key_window)
    is_staged_key = coalesce("batch_name", next_batch).isNotNull()
    has_changed = ~col("value_cad").eqNullSafe(lag("value_cad").over(key_window))
    versions = batch_values.withColumn(
        "is_version", is_staged_key & has_changed
    ).filter("is_version")
    return versions.select(
        *FACT_COLUMNS,
        row_number().over(key_window).alias("version"),
        col("batch_name").alias("from_batch"),
        next_batch.alias("to_batch"),
    )


def build_monthly_vintages(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute each month's imports and exports as of every run date.

    To avoid rebuilding the store for each run, per-key deltas are summed into running totals per
    month, which are then forward-filled across run dates until the month's next change.
    """
    value = col("value_cad")
    run_values = (
        _union_with_merge_key(facts, batches)
        .groupBy(*MERGE_KEY, run_day())
        .agg(max_by(value, struct(*BATCH_ORDER)).alias("value_cad"))
    )
    previous_value = lag(value, 1, 0).over(
        Window.partitionBy(*MERGE_KEY).orderBy("run_day")
    )
    deltas = (
        run_values.withColumn("value_cad", value - previous_value)
        .groupBy("date", "run_day")
        .agg(*flow_sums())
    )

    month_window = Window.partitionBy("date").orderBy("run_day")
    intervals = deltas.select(
        "date",
        F.sum("imports").over(month_window).alias("imports"),
        F.sum("exports").over(month_window).alias("exports"),
        col("run_day").alias("since"),
        lead("run_day").over(month_window).alias("until"),
        batches.agg(collect_set(run_day())).scalar().alias("run_days"),
    )
    since, until = col("since"), col("until")
    valid_days = F.filter(
        "run_days",
        lambda day: (since.isNull() | (day >= since))
        & (until.isNull() | (day < until)),
    )
    return intervals.select(
        explode(valid_days).alias("run_day"), "date", "imports", "exports"
    )


def find_withdrawn_rows(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Find stored rows missing from the latest restatement of their year and flow. A merge would retain them."""
    scope_keys = ["restated_year", "restated_flow"]
    # Materialize so that Catalyst cannot push the regexes below the `distinct` and evaluate them on every row.
    batch_names = materialize(batches.select("batch_name").distinct()).filter(
        col("batch_name").rlike(RESTATEMENT_PATTERN)
    )
    year, flow = (
        regexp_extract("batch_name", RESTATEMENT_PATTERN, group_index)
        for group_index in (1, 2)
    )
    restatements = batch_names.select(
        "batch_name",
        run_day(),
        year.try_cast("int").alias("restated_year"),
        when(flow == "imp", IMPORT).otherwise(EXPORT).alias("restated_flow"),
    )
    # At most two rows per year, so it is safe to broadcast.
    latest_runs = broadcast(
        restatements.groupBy(scope_keys).agg(F.max("run_day").alias("run_day"))
    )
    latest_batches = restatements.join(
        latest_runs, [*scope_keys, "run_day"], "left_semi"
    )
    restated_keys = (
        batches.join(latest_batches, "batch_name")
        .select(*FACT_KEY, *scope_keys)
        .distinct()
    )
    stored = facts.withColumns(
        {"restated_year": year_of("date"), "restated_flow": col("trade_type")}
    )
    withdrawn = join_null_safe(
        stored.join(latest_runs, scope_keys),
        restated_keys,
        [*FACT_KEY, *scope_keys],
        "left_anti",
    )
    return withdrawn.select(*FACT_COLUMNS, "run_day")


def find_schema_overlaps(facts: DataFrame) -> DataFrame:
    """Find month, flow and partner name combinations with both a legacy name-only total and chapter-level rows.

    Their merge keys differ, so neither overwrites the other and reports double-count the value.
    """
    is_legacy = is_legacy_row()
    grouped = facts.filter(col("country_name").isNotNull()).groupBy(
        "date", "trade_type", "country_name"
    )
    totals = grouped.agg(
        F.sum(when(is_legacy, col("value_cad"))).alias("legacy_value"),
        F.sum(when(~is_legacy, col("value_cad"))).alias("detailed_value"),
        count_if(~is_legacy).alias("detailed_rows"),
    )
    return totals.dropna(subset=["legacy_value", "detailed_value"])


def summarize_store_changes(
    before: DataFrame, after: DataFrame, run_name: str
) -> DataFrame:
    """Summarize a completed run's changes to the store by year and flow.

    `after` includes each row's batch name, and keys are unique and never deleted, so the changes can be
    derived from three row counts without joining the two snapshots.
    """
    is_old = col("is_old")
    before_count = count_if(is_old)
    after_count = count_if(~is_old)
    written_count = count_if(col("batch_name").startswith(run_name))
    return (
        _union_before_after(before, after)
        .groupBy("trade_year", "trade_type")
        .agg(
            (written_count - (after_count - before_count)).alias("replaced_rows"),
            (after_count - before_count).alias("added_rows"),
            (after_count - written_count).alias("kept_rows"),
            sum_dollars(where=is_old).alias("value_before"),
            sum_dollars(where=~is_old).alias("value_after"),
        )
    )


def compare_province_exports(
    before: DataFrame, after: DataFrame, years: Collection[int]
) -> DataFrame:
    """Compare exports by province before and after a run for the given years."""
    is_old = col("is_old")
    exports = _union_before_after(before, after).filter(
        is_flow(EXPORT) & col("trade_year").isin(list(years))
    )
    return exports.groupBy("trade_year", province_bucket("province").alias("code")).agg(
        sum_dollars(where=is_old).alias("exports_before"),
        sum_dollars(where=~is_old).alias("exports_after"),
    )


def _union_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    old_rows = before.select(*FACT_COLUMNS, lit(True).alias("is_old"))
    combined = old_rows.unionByName(
        after.withColumn("is_old", lit(False)), allowMissingColumns=True
    )
    return combined.withColumn("trade_year", year_of("date"))
