"""Estimate exports by chapter and province for years that have no domestic feed.

Each month's marginal totals are known: by chapter from total exports, and by province from the publisher's
control totals. Cells are seeded with the distribution from the other years and scaled to match both
(iterative proportional fitting; Deming and Stephan, 1940).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from quayside.functions.codes import CHAPTER_DIGITS
from quayside.functions.money import sum_dollars
from quayside.operators.common import is_flow
from quayside.operators.ingest import (
    to_chapter_lines,
    code_prefix,
    is_feed,
    filter_valid_lines,
    with_string_keys,
)
from quayside.schemas import DOMESTIC_EXPORTS, EXPORT, TOTAL_EXPORTS

MONTH_KEY = ["archive_year", "ym"]
CELL_SCHEMA = (
    "archive_year int, ym int, chapter bigint, province string, estimate double"
)
TOLERANCE = 1e-10
MAX_ITERATIONS = 1_000_000


def rake_export_provinces(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Return one positive `estimate` per month, chapter and province for archive years without domestic lines.

    Spark aggregates the lines into marginal totals and seeds. Each month is then fitted independently as a
    matrix of at most 100 chapters by the number of provinces, regardless of input size.
    """
    domestic_lines = lines.where(is_feed(DOMESTIC_EXPORTS))
    domestic_years = broadcast(domestic_lines.select("archive_year").distinct())

    def compute_marginals(df: DataFrame, key: str) -> DataFrame:
        grouped = df.join(domestic_years, "archive_year", "left_anti").groupBy(
            *MONTH_KEY, key
        )
        return grouped.agg(sum_dollars().alias(f"{key}_target")).where(
            col(f"{key}_target") > 0
        )

    chapter_targets = compute_marginals(
        to_chapter_lines(lines.where(is_feed(TOTAL_EXPORTS))), "chapter"
    )
    province_targets = compute_marginals(
        controls.where(is_flow(EXPORT) & col("province").isNotNull()), "province"
    )
    seeds = (
        filter_valid_lines(domestic_lines)
        .groupBy(code_prefix(CHAPTER_DIGITS).alias("chapter"), "province")
        .count()
    )
    cells = (
        chapter_targets.join(province_targets, MONTH_KEY)
        .join(seeds, ["chapter", "province"], "left")
        .withColumn("seed", coalesce("count", lit(0)) + 1.0)
        .drop("count")
    )
    return with_string_keys(
        cells.groupBy(MONTH_KEY).applyInPandas(_rake_month, CELL_SCHEMA)
    )


def _rake_month(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["chapter", "province"])
    shape = (cells["chapter"].nunique(), -1)
    estimates = cells["seed"].to_numpy(float, copy=True).reshape(shape)
    province_targets = cells["province_target"].to_numpy(float).reshape(shape)[0]
    chapter_targets = cells["chapter_target"].to_numpy(float).reshape(shape)[:, :1]
    chapter_targets = chapter_targets * province_targets.sum() / chapter_targets.sum()
    for _ in range(MAX_ITERATIONS):
        estimates *= province_targets / estimates.sum(axis=0)
        scale_factors = chapter_targets / estimates.sum(axis=1, keepdims=True)
        if np.abs(scale_factors - 1).max() < TOLERANCE:
            return cells[[*MONTH_KEY, "chapter", "province"]].assign(
                estimate=estimates.ravel()
            )
        estimates *= scale_factors
    raise ArithmeticError(
        f"The estimates of period {cells['ym'].iloc[0]} do not converge."
    )
