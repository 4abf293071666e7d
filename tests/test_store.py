"""Tests for the fact store and the ingest and merge operations that update it."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, raise_error, when

from quayside.operators import coverage
from quayside.operators.common import filter_facts
from quayside.operators.conform import conform_facts
from quayside.operators.ingest import split_exports
from quayside.operators.upsert import upsert_newest
from quayside.plans import extract, update
from quayside.plans.drill import PartialWriteTable, InjectedFailure, run_recovery_drill
from quayside.plans.feeds import parquet_feed_source
from quayside.plans.merge import (
    remove_superseded_data,
    import_store,
    merge_batches,
    merge_staged,
)
from quayside.queries.sql import MERGED_STORE
from quayside.schemas import BATCH_COLUMNS, FEEDS
from quayside.session import session_setting
from quayside.settings import Settings
from quayside.sources.batches import read_batch_folder, read_batches
from quayside.sources.store import fact_store, read_store, staged_batch_names
from quayside.sources.tables import read_table
from tests.support import (
    to_multiset,
    batches,
    connect_duckdb,
    fact,
    facts,
    create_df,
    lines,
    month,
    count_scanned_rows,
    write_table,
)

SETTINGS = Settings(now=datetime(2026, 11, 15))


def get_file_mtimes(path: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def test_residuals_keep_zeros_negatives_and_null_partners(spark):
    total_exports = {None: 100, "AA": 50, "BB": 40, "CC": 20}
    domestic_exports = [
        (None, "ON", 60),
        (None, "QC", 30),
        ("AA", "ON", 50),
        ("BB", "nan", 45),
        ("DD", "ON", 7),
    ]
    lines_df = lines(
        spark,
        *(
            ("Exp", 2024, 202401, 9011100, code, "ignored", value)
            for code, value in total_exports.items()
        ),
        *(("DomExp", 2024, 202401, 9, *line) for line in domestic_exports),
    )
    assert to_multiset(
        split_exports(lines_df), "country_code", "province", "is_residual", "value_cad"
    ) == to_multiset(
        [
            (None, "ON", False, 60),
            (None, "QC", False, 30),
            (None, None, True, 10),
            ("AA", "ON", False, 50),
        ]
        + [
            ("AA", None, True, 0),
            ("BB", None, False, 45),
            ("BB", None, True, -5),
            ("CC", None, True, 20),
        ]
        + [("DD", "ON", False, 7)]
    )


def test_merge_upserts_null_keys_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    residual = fact(flow="Export", province=None, value=10)
    other_rows = [fact("2023-05"), fact("2024-02")]
    import_store(warehouse.store, facts(spark, residual, *other_rows))
    before_df = warehouse.facts()

    for _ in range(2):
        assert merge_batches(
            warehouse.store, batches(spark, ("b", 1, *residual[:-1], 0))
        ) == {"2024-01"}
        assert to_multiset(warehouse.facts()) == to_multiset(
            [(*residual[:-1], 0), *other_rows]
        )

    rewritten_files = set(warehouse.facts().inputFiles()) - set(before_df.inputFiles())
    assert [Path(file).parent.name for file in rewritten_files] == ["date=2024-01"]
    assert to_multiset(before_df) == to_multiset(
        [residual, *other_rows]
    ) and to_multiset(warehouse.facts([2023])) == to_multiset(other_rows[:1])
    assert [Path(folder).name for folder in warehouse.store.superseded_folders()] == [
        "date=2024-01"
    ] * 2


def test_month_range_filter_prunes_partitions(spark, warehouse):
    import_store(
        warehouse.store, facts(spark, *(fact(month(n)) for n in range(10, 17)))
    )
    selected_months = ["2019-12", "2020-01", "2020-02"]
    for file in Path(warehouse.store.path).rglob("*.parquet"):
        if file.parent.name.removeprefix("date=") not in selected_months:
            # Corrupt out-of-range files so that reading them would fail.
            file.write_bytes(b"not Parquet")
    filtered_df = filter_facts(
        warehouse.facts(),
        first_month=selected_months[0],
        last_month=selected_months[-1],
    )
    assert to_multiset(filtered_df) == to_multiset(list(map(fact, selected_months)))


@pytest.mark.parametrize("batch_rows", [1, 5_000])
def test_imported_store_keeps_last_row_per_key_regardless_of_batch_size(
    spark, warehouse, tmp_path, batch_rows
):
    write_table(
        tmp_path, "trade_facts", [fact(code=f"P{n % 3}", value=9 - n) for n in range(9)]
    )
    import_store(
        warehouse.store, read_batches(spark, [str(tmp_path / "trade_facts.parquet")])
    )
    merge_batches(
        warehouse.store,
        batches(spark, *(("a", n, *fact(value=7)) for n in range(batch_rows))),
    )
    assert to_multiset(warehouse.facts()) == to_multiset(
        [fact(value=7), *(fact(code=f"P{n}", value=3 - n) for n in range(3))]
    )


def test_cleanup_removes_only_superseded_data_from_current_run(spark, warehouse):
    import_store(
        fact_store(spark, warehouse.store.path),
        facts(spark, fact(value=1), fact("2024-02")),
    )
    for value in (2, 3):
        merge_batches(warehouse.store, batches(spark, ("a", 1, *fact(value=value))))

    for _ in range(2):
        (retained_import_dir,) = remove_superseded_data(warehouse.store)
        assert pq.read_table(retained_import_dir)["value_cad"].to_pylist() == [1]
        assert to_multiset(warehouse.facts()) == to_multiset(
            [fact(value=3), fact("2024-02")]
        )
        assert warehouse.store.read_all_files().count() == 3


def test_incremental_merges_match_full_merge(spark, warehouse, odd_dir):
    import_store(warehouse.store, read_table(spark, odd_dir, "trade_facts"))
    staged_df = conform_facts(read_table(spark, odd_dir, "staged_facts"))
    for predicate in ("row_no < 8", "row_no >= 20", "row_no BETWEEN 5 AND 19"):
        merge_batches(warehouse.store, staged_df.filter(predicate), upsert_newest)
    assert to_multiset(warehouse.facts()) == to_multiset(
        connect_duckdb(odd_dir).sql(MERGED_STORE).fetchall()
    )


def test_later_merge_takes_precedence_regardless_of_batch_name(spark, warehouse):
    merge_batches(
        warehouse.store,
        batches(spark, ("z", 9, *fact(value=1)), ("z", 10, *fact(date=None, value=1))),
    )
    merge_batches(
        warehouse.store,
        batches(spark, ("a", 1, *fact(value=2)), ("a", 2, *fact(date=None, value=2))),
    )
    assert to_multiset(warehouse.facts()) == to_multiset(
        [fact(value=2), fact(date=None, value=2)]
    )


def test_staged_batch_is_merged_once_and_does_not_overwrite_later_correction(
    spark, warehouse
):
    def stage_and_merge(year: int, value: int) -> set[str]:
        batch_df = facts(spark, fact(f"{year}-01", value=value)).withColumn(
            "archive_year", lit(year)
        )
        warehouse.staging.replace(batch_df, staged_batch_names([year]))
        return merge_staged(warehouse, SETTINGS.now)

    stage_and_merge(2024, 1)
    merge_batches(warehouse.store, batches(spark, ("fix", 1, *fact(value=2))))
    assert (
        stage_and_merge(2025, 3) == {"2025-01"}
        and merge_staged(warehouse, SETTINGS.now) == set()
    )
    assert to_multiset(warehouse.facts()) == to_multiset(
        [fact(value=2), fact("2025-01", value=3)]
    )
    stage_and_merge(2024, 4)
    assert to_multiset(warehouse.facts([2024])) == to_multiset([fact(value=4)])


def test_merging_empty_batch_is_noop(spark, warehouse, tmp_path):
    empty_df = read_batch_folder(spark, str(tmp_path / "missing"))
    merge_batches(warehouse.store, empty_df)
    assert read_store(spark, warehouse.store.path) is None

    import_store(warehouse.store, facts(spark, fact()))
    mtimes_before = get_file_mtimes(warehouse.store.path)
    merge_batches(warehouse.store, empty_df)
    assert get_file_mtimes(warehouse.store.path) == mtimes_before


def test_mixed_schema_batches_merge_in_filename_and_row_order(
    spark, warehouse, tmp_path
):
    current_columns = {
        "date": ["2024-01"] * 2,
        "trade_type": ["Export"] * 2,
        "hs2": ["84"] * 2,
        "country_code": ["BR"] * 2,
    }
    tables = {
        "1_legacy": {
            "month": ["2024-01"] * 2,
            "flow": ["import"] * 2,
            "partner": ["Peru", "Chile"],
        },
        "2_simple": {
            "date": ["2024-01"] * 2,
            "trade_type": ["Import"] * 2,
            "country_name": ["Peru"] * 2,
        },
        "3_current": current_columns
        | {"country_name": ["Brasil", "Brazil"], "province": [None, None]},
    }
    for (name, columns), values in zip(
        tables.items(), (["1", "2.9"], [3.0, 4.9], [5, 6])
    ):
        pq.write_table(
            pa.table(columns | {"value_cad": values}), tmp_path / f"{name}.parquet"
        )

    merge_batches(warehouse.store, read_batch_folder(spark, str(tmp_path)))

    assert to_multiset(
        warehouse.facts(), "trade_type", "country_name", "province", "value_cad"
    ) == to_multiset(
        [
            ("Import", "Peru", None, 4),
            ("Import", "Chile", None, 2),
            ("Export", "Brazil", None, 6),
        ]
    )


def test_failed_write_leaves_store_unchanged(spark, warehouse):
    batch_df = batches(spark, ("a", 1, *fact("2023-01")), ("a", 2, *fact("2024-01")))
    with pytest.raises(InjectedFailure):
        merge_batches(PartialWriteTable(**vars(warehouse.store)), batch_df)
    assert (
        get_file_mtimes(warehouse.store.path)
        and read_store(spark, warehouse.store.path) is None
    )

    merge_batches(warehouse.store, batch_df)
    failing_expr = when(col("row_no") == 2, raise_error("made-up failure")).otherwise(7)
    with pytest.raises(PySparkException):
        warehouse.store.replace(
            batch_df.repartition(2).withColumn("value_cad", failing_expr)
        )
    with pytest.raises(ValueError):
        warehouse.store.replace(batch_df, ["2023-01"])
    assert to_multiset(warehouse.store.read(), *BATCH_COLUMNS) == to_multiset(batch_df)


def test_concurrent_write_conflict_rejects_second_commit(spark, warehouse):
    class ConflictingWriteTable(type(warehouse.store)):
        def _write(self, df):
            import_store(warehouse.store, facts(spark, fact(value=1)))
            return super()._write(df)

    with pytest.raises(FileExistsError):
        import_store(
            ConflictingWriteTable(**vars(warehouse.store)), facts(spark, fact(value=2))
        )
    assert to_multiset(warehouse.facts()) == to_multiset([fact(value=1)])


def test_plain_parquet_store_is_read_only(spark, tmp_path):
    facts(spark, fact()).write.parquet(path := str(tmp_path / "old"))
    assert to_multiset(read_store(spark, path)) == to_multiset([fact()])
    with pytest.raises(ValueError):
        fact_store(spark, path)


def test_get_years_to_load(spark):
    rows = [
        fact(month(n), "Export", province=None if n // 12 == 1 else "ON")
        for n in range(60)
        if n != 26
    ]
    settings = Settings(now=datetime(2023, 6, 1))
    assert extract.get_years_to_load(facts(spark, *rows), settings) == [
        2020,
        2021,
        2023,
    ]
    assert extract.get_years_to_load(
        facts(spark, *rows), replace(settings, first_year=2022)
    ) == [2020, 2023]
    all_years = [2019, 2020, 2021, 2022, 2023]
    assert (
        extract.get_years_to_load(
            facts(spark, *rows), replace(settings, reprocess_all=True)
        )
        == all_years
    )
    assert (
        extract.get_years_to_load(None, settings)
        == extract.get_years_to_load(facts(spark), settings)
        == all_years
    )


def test_coverage_handles_legacy_schemas_without_date_or_province(spark):
    legacy_df = create_df(
        spark,
        [("2024-01", "export", "5")],
        "month string, flow string, value_cad string",
    )
    assert (
        not coverage.month_coverage(legacy_df, 2024, 2024)
        .filter("is_present")
        .collect()
    )
    assert not coverage.years_missing_province(
        facts(spark, fact(flow="Export")).drop("province")
    ).collect()


def test_extract_overwrites_only_its_own_batches(spark, warehouse, odd_dir):
    warehouse.staging.replace(
        facts(spark, fact(code="OLD")).withColumn(
            "archive_year", explode(lit([2024, 2025]))
        )
    )
    extraction = extract.extract(parquet_feed_source(odd_dir), warehouse, [2019, 2025])

    assert extraction == extract.Extraction(staged_years=[2025], skipped_years=[2019])
    assert to_multiset(
        warehouse.staging.read().filter("country_code = 'OLD'"), "archive_year"
    ) == to_multiset([(2024,)])
    header, *records = (
        line.split(",")
        for line in Path(warehouse.audit_dir, "reconciliation.csv").read_text().split()
    )
    assert header == [
        "archive_year",
        "trade_type",
        "date",
        "detail_total",
        "ref_total",
        "gap_cad",
        "gap_pct",
    ]
    assert records == sorted(records) and {record[0] for record in records} == {"2025"}
    assert not warehouse.store.exists()


def test_load_requires_only_imports_and_total_exports(warehouse, tmp_path):
    write_table(
        tmp_path / "feeds",
        "import_lines",
        [(2024, 202401, 901110000, "BR", "ON", None, 5)],
    )
    write_table(
        tmp_path / "feeds", "export_lines", [(2024, 202401, 9011100, "BR", None, 7)]
    )
    update.refresh_store(
        parquet_feed_source(str(tmp_path / "feeds")), warehouse, SETTINGS
    )
    assert to_multiset(
        warehouse.facts(), "trade_type", "country_name", "province", "value_cad"
    ) == to_multiset(
        [("Import", "Other (BR)", "ON", 5), ("Export", "Other (BR)", None, 7)]
    )


def test_extract_scans_each_feed_once_and_writes_one_file_per_batch(
    spark, warehouse, odd_dir
):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        counts = count_scanned_rows(
            spark, lambda: extract.extract(parquet_feed_source(odd_dir), warehouse)
        )
    for feed in FEEDS:
        assert (
            counts[feed.table]
            == pq.read_metadata(f"{odd_dir}/{feed.table}.parquet").num_rows
        )
    assert len(warehouse.staging.read().inputFiles()) == len(
        warehouse.staging.versions()
    )


def test_reloading_incomplete_year_does_not_overwrite_later_release(
    warehouse, tmp_path
):
    periods = [
        (2024, 202412, 5),
        *((2025, ym, 7) for ym in (202412, *range(202501, 202513))),
    ]
    write_table(
        tmp_path,
        "import_lines",
        [(year, ym, 1, "BR", "ON", None, value) for year, ym, value in periods],
    )
    write_table(
        tmp_path,
        "export_lines",
        [(year, year * 100 + 1, None, "BR", None, 1) for year in (2024, 2025)],
    )
    runs = []
    for _ in range(2):
        extraction = update.refresh_store(
            parquet_feed_source(str(tmp_path)), warehouse, SETTINGS
        )
        runs.append(
            (extraction.staged_years, to_multiset(warehouse.facts(), "value_cad"))
        )
    assert runs == [
        ([2024, 2025], to_multiset([(7,)] * 13)),
        ([2024], to_multiset([(7,)] * 13)),
    ]


def test_recovery_drill_injects_two_failures_and_reload_is_idempotent(
    spark, warehouse, odd_dir
):
    import_store(warehouse.store, read_table(spark, odd_dir, "trade_facts"))
    source = parquet_feed_source(odd_dir)
    years = extract.get_years_to_load(warehouse.facts(), SETTINGS)
    assert len(run_recovery_drill(source, warehouse, SETTINGS)) == 2
    recovered_rows = to_multiset(warehouse.facts())
    update.load_years(source, warehouse, years, SETTINGS)
    assert to_multiset(warehouse.facts()) == recovered_rows
