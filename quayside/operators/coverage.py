"""Store coverage checks that determine which years an incremental run must load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from quayside.functions.codes import has_province
from quayside.functions.money import sum_dollars
from quayside.functions.months import month_from_index, year_of
from quayside.operators.common import is_flow
from quayside.operators.conform import conform_facts
from quayside.schemas import EXPORT, FACT_SCHEMA, IMPORT
from quayside.sources.tables import empty_table

ROW_COUNTS = ("fact_rows", "import_rows", "export_rows")


def count_rows_by_month(store: DataFrame) -> DataFrame:
    """Return row counts for each stored month. The result is empty if the store has no `date` column.

    `unsplit_rows` counts exports without a province, and is 0 if the store has no `province` column.
    """
    has_province_column = lit("province" in store.columns)
    facts = (
        conform_facts(store)
        if "date" in store.columns
        else empty_table(store.sparkSession, FACT_SCHEMA)
    )
    is_missing_province = (
        has_province_column & is_flow(EXPORT) & ~has_province(col("province"))
    )
    return facts.groupBy("date").agg(
        count("*").alias("fact_rows"),
        count_if(is_flow(IMPORT)).alias("import_rows"),
        count_if(is_flow(EXPORT)).alias("export_rows"),
        count_if(is_missing_province).alias("unsplit_rows"),
        sum_dollars(where=is_flow(EXPORT)).alias("exports"),
    )


def month_coverage(store: DataFrame, first_year: int, current_year: int) -> DataFrame:
    """Return row counts for every month in the given year range, plus any stored months outside it."""
    calendar = store.sparkSession.range(
        first_year * 12, (current_year + 1) * 12, numPartitions=1
    )
    monthly_counts = count_rows_by_month(store).unionByName(
        calendar.select(month_from_index(col("id")).alias("date")),
        allowMissingColumns=True,
    )
    count_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in ROW_COUNTS)
    return (
        monthly_counts.groupBy("date")
        .agg(*count_exprs)
        .withColumn("is_present", col("fact_rows") > 0)
    )


def years_missing_province(store: DataFrame) -> DataFrame:
    """Return the years that have export rows, but none with a province."""
    year_coverage = _summarize_year_coverage(
        count_rows_by_month(store).withColumn("trade_year", year_of("date"))
    )
    return year_coverage.filter("needs_province").select(
        "trade_year", "export_rows", "exports"
    )


def years_to_refresh(store: DataFrame, first_year: int, current_year: int) -> DataFrame:
    """Return the years to reload, flagged by reason: missing months, exports without provinces, or current year.

    The current year is always included, because the publisher adds and revises months throughout the year.
    """
    year = col("trade_year")
    calendar = store.sparkSession.range(
        min(first_year, current_year), current_year + 1, numPartitions=1
    )
    expected_years = calendar.select(col("id").cast("int").alias("trade_year"))
    monthly_counts = count_rows_by_month(store).withColumn(
        "trade_year", year_of("date")
    )
    is_incomplete = year.between(first_year, current_year) & (col("missing_months") > 0)
    return (
        _summarize_year_coverage(
            monthly_counts.unionByName(expected_years, allowMissingColumns=True)
        )
        .select(
            "trade_year",
            "missing_months",
            "needs_province",
            (year == current_year).alias("is_current"),
        )
        .filter(col("is_current") | col("needs_province") | is_incomplete)
    )


def _summarize_year_coverage(monthly_counts: DataFrame) -> DataFrame:
    export_rows = F.sum("export_rows")
    all_missing_province = (export_rows > 0) & (F.sum("unsplit_rows") == export_rows)
    return monthly_counts.groupBy("trade_year").agg(
        (12 - count("date")).cast("int").alias("missing_months"),
        coalesce(all_missing_province, lit(False)).alias("needs_province"),
        export_rows.alias("export_rows"),
        F.sum("exports").alias("exports"),
    )
