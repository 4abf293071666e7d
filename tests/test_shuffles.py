"""Tests that loads and merges avoid redundant shuffles without changing how edge-case rows are handled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from quayside.operators.common import join_null_safe
from quayside.plans.extract import stage_batches
from quayside.plans.feeds import Feeds
from quayside.plans.merge import merge_releases
from quayside.schemas import TABLE_SCHEMAS
from quayside.session import session_setting
from quayside.sources.tables import empty_table
from quayside.sources.versioned import NULL_PARTITION, VersionedTable
from quayside.streaming.feeds import follow_archives
from tests.support import to_multiset, fact, create_df, lines, make_zip
from tests.test_bounded_work import HEADER, collect_stage_metrics

ROWS = 6_000


def count_shuffled_rows(spark, job: Callable[[], object]) -> int:
    """Count a job's shuffle write records, with automatic broadcast joins disabled to simulate large tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        stages = {stage.stageId(): stage for stage in collect_stage_metrics(spark, job)}
    return sum(stage.shuffleWriteRecords() for stage in stages.values())


def make_release_df(
    spark, value: int, date_expr: str = "'2024-0' || (id % 3 + 1)"
) -> DataFrame:
    return spark.range(0, ROWS, 1, 2).select(
        lit(f"batch {value}").alias("batch_name"),
        col("id").alias("row_no"),
        expr(date_expr).alias("date"),
        lit("Import").alias("trade_type"),
        col("id").cast("string").alias("country_code"),
        lit(value).alias("value_cad"),
        lit(2024).alias("archive_year"),
    )


def stage_lines(warehouse, lines_df: DataFrame) -> None:
    controls_df, countries_df = (
        empty_table(warehouse.spark, TABLE_SCHEMAS[f"{n}_lines"])
        for n in ("control", "country")
    )
    stage_batches(
        Feeds(
            lines_df, controls_df, countries_df, lines_df.select("archive_year", "feed")
        ),
        warehouse,
        [2024],
    )


def imports(spark, value: int) -> DataFrame:
    return lines(
        spark, *(("Imp", 2024, 202401, 1, f"P{n}", "ON", value) for n in range(ROWS))
    )


def test_aggregating_and_staging_lines_shuffles_once(spark, warehouse):
    assert (
        round(
            count_shuffled_rows(
                spark, lambda: stage_lines(warehouse, imports(spark, 1))
            )
            / ROWS
        )
        == 1
    )
    assert to_multiset(warehouse.staging.read(), "value_cad") == {(1,): ROWS}


def test_staging_parallelism_scales_with_input_and_colocates_edge_case_keys(
    spark, warehouse
):
    exports = [
        ("Exp", 2024, 202401, 9011100, None, None, 100),
        ("DomExp", 2024, 202401, 9, None, "ON", 30),
    ] * 2
    missing_province_rows = [
        ("Imp", 2024, 202401, 1, None, province, 5)
        for province in (None, "nan", "<NA>")
    ]
    incomplete_rows = [
        ("Imp", 2024, 202401, 1, "", None, None),
        ("Imp", 2024, 202401, None, "BR", "ON", 9),
    ]
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
    ):
        stage_lines(
            warehouse,
            imports(spark, 1).union(
                lines(spark, *exports, *missing_province_rows, *incomplete_rows)
            ),
        )
    staged_df = warehouse.staging.read()
    assert len(staged_df.inputFiles()) > 8 and staged_df.count() == ROWS + 4
    assert to_multiset(
        staged_df.filter("value_cad != 1"),
        "trade_type",
        "country_code",
        "province",
        "value_cad",
    ) == to_multiset(
        [
            ("Export", None, None, 140),
            ("Export", None, "ON", 60),
            ("Import", None, None, 15),
            ("Import", "", None, 0),
        ]
    )
    stage_lines(warehouse, lines(spark))
    assert warehouse.staging.read().isEmpty()


def test_merged_digests_are_written_without_extra_shuffle(spark, warehouse, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    text = (
        HEADER
        + "".join(f"202401,1,P{n},ON,5\n" for n in range(ROWS))
        + "202401,1,,,7\n" * 2
        + ",1,BR,ON,9\n"
    )
    (landing_dir / "Imp_2024.zip").write_bytes(make_zip({"ODPFN014_1.csv": text}))
    # Add a deliberately corrupt archive with no year in its filename.
    (landing_dir / "stray.zip").write_bytes(b"not a ZIP file")

    def run_stream() -> None:
        follow_archives(str(landing_dir), warehouse, str(tmp_path / "job"))

    # One shuffle aggregates the archive's lines and one merges them. Nothing is staged until the exports arrive.
    assert round(count_shuffled_rows(spark, run_stream) / ROWS) == 2
    (landing_dir / "Exp_2024.zip").write_bytes(make_zip({"ODPFN017_1.csv": HEADER}))
    run_stream()
    assert to_multiset(warehouse.staging.read(), "province", "value_cad") == {
        ("ON", 5): ROWS,
        (None, 14): 1,
    }
    assert warehouse.quarantine.read().count() == 1


def test_staged_batch_change_detection_adds_no_shuffle(spark, warehouse):
    stage_lines(warehouse, imports(spark, 1))
    assert (
        round(
            count_shuffled_rows(
                spark, lambda: stage_lines(warehouse, imports(spark, 2))
            )
            / ROWS
        )
        == 1
    )
    assert to_multiset(warehouse.staging.read(), "value_cad") == {(2,): ROWS}


def test_checksum_collision_does_not_mark_partition_unchanged(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "name string, code string, province string", "name"
    )
    unchanged_rows = [(None, "ON", None)] * 2
    table.replace(
        create_df(spark, [("moved", "ON", None), *unchanged_rows], table.schema)
    )
    # Spark's hash skips nulls, so moving the value to the other column produces the same hash.
    updated_df = create_df(
        spark, [("moved", None, "ON"), *unchanged_rows], table.schema
    )
    assert table.repeated_partitions(updated_df, ["moved", NULL_PARTITION]) == {
        NULL_PARTITION
    }


def test_release_is_shuffled_once_to_compare_and_once_to_write(spark, warehouse):
    def count_shuffles(value: int) -> int:
        return round(
            count_shuffled_rows(
                spark,
                lambda: merge_releases(warehouse.store, make_release_df(spark, value)),
            )
            / ROWS
        )

    # The store has as many rows as the release, and they go through the same shuffles.
    assert [count_shuffles(1), count_shuffles(1), count_shuffles(2)] == [2, 2, 4]
    assert to_multiset(warehouse.facts(), "value_cad") == {(2,): ROWS}


def test_merge_parallelism_scales_with_month_size(spark, warehouse):
    skewed_df = make_release_df(
        spark, 1, "if(id % 2 = 0, NULL, '2024-0' || (id % 9 + 1))"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        stages = collect_stage_metrics(
            spark, lambda: merge_releases(warehouse.store, skewed_df)
        )
    file_counts = Counter(
        Path(file).parent.name for file in warehouse.facts().inputFiles()
    )
    assert (
        file_counts.pop(f"date={NULL_PARTITION}") >= 3
        and max(file_counts.values()) <= 2
    )
    assert sum(stage.outputRecords() for stage in stages) == ROWS


def test_distinct_join_keys_do_not_match_on_hash_collision(spark):
    left_df = create_df(
        spark, [(1, "a"), (1, "b"), (1, None), (1, "")], "hashed bigint, name string"
    )
    right_df = create_df(
        spark,
        [(1, "a", 5), (1, None, 6), (1, "c", 7)],
        "hashed bigint, name string, value bigint",
    )
    joined_df = join_null_safe(
        left_df, right_df, ["hashed", "name"], "left", hash_key="hashed"
    )
    assert to_multiset(joined_df, "name", "value") == to_multiset(
        [("a", 5), ("b", None), (None, 6), ("", None)]
    )


def test_merge_releases_handles_null_malformed_and_duplicate_keys(spark, warehouse):
    def merge_rows(*rows: tuple) -> set[str]:
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            return merge_releases(
                warehouse.store, create_df(spark, list(rows), warehouse.store.schema)
            )

    null_key_row = fact(None, None, None, None, None, None)
    unnamed_row = fact("no month", hs2=None, code=None, name=None)
    named_row = fact("no month", hs2=None, code=None, name="Peru")
    revised_row = fact(value=2)
    initial_rows = [
        ("a", n, *row, 2024)
        for n, row in enumerate([null_key_row, unnamed_row, named_row, fact()])
    ]
    assert merge_rows() == set() and not warehouse.store.exists()
    assert merge_rows(*initial_rows, *initial_rows) == {
        NULL_PARTITION,
        "no month",
        "2024-01",
    }

    unchanged_rows = [
        ("b", n, *row, 2024)
        for n, row in enumerate([("", *null_key_row[1:]), unnamed_row, named_row])
    ]
    stale_rows = [
        ("a", 9, *named_row[:-1], 7, 2024),
        ("c", 0, *null_key_row[:-1], 7, None),
        ("c", 1, *fact(value=7), 2023),
    ]
    assert merge_rows(
        *unchanged_rows, *stale_rows, *[("b", 9, *revised_row, 2024)] * 2
    ) == {"2024-01"}
    assert to_multiset(warehouse.store.read()) == to_multiset(
        [*initial_rows[:3], ("b", 9, *revised_row, 2024)]
    )
