"""Tests for the I/O cost of incremental jobs, superseded version listing and storage growth metrics."""

from __future__ import annotations

import csv
import json
import logging
import random
from datetime import datetime
from pathlib import Path

import pytest

from quayside.cli import main
from quayside.operators import reports
from quayside.operators.common import filter_trade_flows, trailing_window
from quayside.plans.feeds import zip_feed_source
from quayside.plans.forecast import publish_all_forecasts
from quayside.plans.merge import import_store, merge_batches, merge_releases
from quayside.plans.retention import growth
from quayside.plans.update import refresh_store
from quayside.schemas import FACT_COLUMNS, IMPORTS
from quayside.settings import Settings
from quayside.sources.batches import read_batches
from quayside.sources.names import LabelLookups
from quayside.sources.versioned import NULL_PARTITION
from quayside.streaming.feeds import follow_archives, update_import_totals
from quayside.streaming.runner import stream_lines, stream_table
from quayside.streaming.store import update_batch_ledger, update_report
from tests.support import (
    to_multiset,
    batches,
    fact,
    facts,
    create_df,
    month,
    count_scanned_rows,
    write_table,
    make_zip,
)


@pytest.mark.parametrize("odd_months", [0, 2])
def test_snapshots_prune_partitions_outside_window(spark, warehouse, odd_months):
    reexport_rows = [fact(month(20 + n), flow="Re-export") for n in range(odd_months)]
    import_store(
        warehouse.store,
        facts(
            spark,
            *(fact(month(n)) for n in range(20) if n != 15),
            *reexport_rows,
            fact(None),
        ),
    )
    for file in Path(warehouse.store.path).rglob("*.parquet"):
        if not f"date={month(8)}" <= file.parent.name <= "date=9999":
            # Corrupt the file so that the test fails if this partition is scanned.
            file.write_bytes(b"not Parquet")
    facts_df = reports.prepare_report_facts(warehouse.facts())
    lookups = LabelLookups.default(spark)

    expected = "ON", 11, 0, "Ontario", 11, month(8), month(19)
    assert to_multiset(
        reports.provinces(facts_df, lookups.provinces).drop("position")
    ) == to_multiset([expected])
    assert to_multiset(
        reports.provinces_commodities(facts_df, lookups.hs), "hs2", "total"
    ) == to_multiset([("84", 11)])
    main(["snapshots", "--warehouse", str(Path(warehouse.site_dir).parent)])
    (published,) = json.loads(
        Path(warehouse.site_dir, "json/provinces.json").read_bytes()
    )
    assert tuple(published.values()) == expected


def test_trailing_window_is_based_on_rows_not_partition_listing(spark, warehouse):
    import_store(
        warehouse.store,
        facts(
            spark, fact("2024-01", flow="Re-export"), fact("2024-02", flow="Re-export")
        ),
    )
    assert trailing_window(filter_trade_flows(warehouse.facts()), 2).collect() == []
    for year in (2023, 2025):
        extra_rows = [fact(f"{year}-0{n}") for n in (1, 2, 3)]
        assert to_multiset(
            trailing_window(
                filter_trade_flows(warehouse.facts().union(facts(spark, *extra_rows))),
                2,
            )
        ) == to_multiset(extra_rows[1:])


def test_merge_scans_input_batches_once(spark, warehouse, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("in")
    write_table(
        input_dir, "trade_facts", [fact(month(n % 3), value=n) for n in range(50)]
    )
    batches_df = read_batches(spark, [str(input_dir / "trade_facts.parquet")])
    assert (
        count_scanned_rows(spark, lambda: merge_batches(warehouse.store, batches_df))[
            "trade_facts"
        ]
        == 50
    )
    assert to_multiset(warehouse.facts(), "value_cad") == to_multiset(
        [(47,), (48,), (49,)]
    )


def test_monthly_reload_writes_only_changed_partitions(warehouse, tmp_path_factory):
    def reload_and_get_written_months(day: int, values: dict[int, int]) -> set[str]:
        landing_dir = tmp_path_factory.mktemp("landed")
        versions_before = warehouse.store.versions()
        csv_text = "Year,HS,Country,Value\n" + "".join(
            f"{ym},1,BR,{value}\n" for ym, value in values.items()
        )
        (landing_dir / "Imp_2026.zip").write_bytes(
            make_zip({"ODPFN014_1.csv": csv_text})
        )
        (landing_dir / "Exp_2026.zip").write_bytes(
            make_zip({"ODPFN017_1.csv": csv_text})
        )
        refresh_store(
            zip_feed_source(str(landing_dir)),
            warehouse,
            Settings(now=datetime(2026, 6, day), first_year=2026),
        )
        assert to_multiset(warehouse.facts(), "value_cad") == to_multiset(
            [(value,) for value in values.values()] * 2
        )
        return {
            date
            for date, _ in warehouse.store.versions().items() - versions_before.items()
        }

    initial_values = {202601: 5, 202602: 6, 202603: 7}
    assert reload_and_get_written_months(1, initial_values) == {
        "2026-01",
        "2026-02",
        "2026-03",
    }
    assert (
        reload_and_get_written_months(2, initial_values) == set()
        and len(warehouse.store.commits()) == 1
    )
    assert reload_and_get_written_months(
        3, initial_values | {202602: 0, 202604: 8}
    ) == {"2026-02", "2026-04"}
    assert [Path(folder).name for folder in warehouse.store.superseded_folders()] == [
        "date=2026-02"
    ]


def test_merge_skips_unchanged_partitions_and_matches_reference_upsert(
    spark, warehouse
):
    rng, expected = random.Random(0), {}
    for merge_index in range(4):
        rows, previous = [], dict(expected)
        for row_no in range(60):
            date, hs2 = rng.choice([None, *map(month, range(10))]), rng.choice(
                ["84", None]
            )
            row = fact(
                date,
                "Export",
                hs2,
                None,
                rng.choice(["Peru", None]),
                None,
                rng.choice([0, 0, 0, 0, 1]),
            )
            rows.append(
                (str(merge_index), row_no, *row, rng.choice([None, 2019, 2020, 2020]))
            )
        for _, _, *row in rows:
            key = row[0], row[2], None if row[2] else row[4]
            if key not in expected or (row[-1] or 0) >= (expected[key][-1] or 0):
                expected[key] = tuple(row)

        changed_months = merge_releases(
            warehouse.store, create_df(spark, rows, warehouse.store.schema)
        )

        assert to_multiset(
            warehouse.store.read(), *FACT_COLUMNS, "archive_year"
        ) == to_multiset(list(expected.values()))
        assert changed_months == {
            date or NULL_PARTITION
            for (date, *_), _ in expected.items() - previous.items()
        }
    assert 0 < len(changed_months) < len({row[2] for row in rows})


def test_streams_read_each_file_once_and_superseded_versions_are_listed(
    spark, warehouse, tmp_path, caplog, capsys
):
    root = Path(warehouse.site_dir).parent
    landing_dir = tmp_path / "inbox"
    jobs_dir = tmp_path / "jobs"
    countries_df = create_df(
        spark, [], "archive_year int, country_code string, country_name string"
    )
    caplog.set_level(logging.INFO, "quayside.streaming.runner")
    for day in (1, 2):
        rows = [
            (f"2026-03-01_{day}", n, datetime(2026, 3, day), *fact(value=n))
            for n in range(7)
        ]
        write_table(landing_dir / "staged_facts", "staged_facts", rows, f"file-{day}")
        write_table(
            landing_dir / "import_lines",
            "import_lines",
            [(2024, 202401, 1, "BR", "ON", None, 5)] * 3,
            f"file-{day}",
        )
        (landing_dir / f"{day}_Imp_2024.zip").write_bytes(
            make_zip({"ODPFN014_1.csv": "Year,HS,Country,Value\n202401,1,BR,5"})
        )
        staged_stream = stream_table(spark, str(landing_dir), "staged_facts")
        update_report(
            staged_stream,
            warehouse,
            f"{root}/streams/report",
            "monthly",
            reports.monthly,
        )
        update_batch_ledger(staged_stream, f"{jobs_dir}/batches")
        update_import_totals(
            stream_lines(spark, str(landing_dir), [IMPORTS]),
            countries_df,
            f"{jobs_dir}/imports",
        )
        follow_archives(str(landing_dir), warehouse, f"{root}/streams/archives")
        current_forecast_dir = publish_all_forecasts(
            warehouse.facts(), warehouse.site_dir, Settings()
        )

    assert [
        record.args[1] for record in caplog.records if record.name.endswith("runner")
    ] == [7, 7, 3, 1] * 2
    main(["superseded", "--warehouse", str(root), "--jobs", str(jobs_dir)])
    superseded_dirs = capsys.readouterr().out.splitlines()
    dataset_names = [
        Path(folder).parents[2 if "/versions/" in folder else 0].name
        for folder in superseded_dirs
    ]
    assert sorted(dataset_names) == [
        "digests",
        "forecasts",
        "ledger",
        "rollup",
        "seen",
        "store",
        "sums",
    ]
    assert current_forecast_dir not in superseded_dirs and all(
        Path(folder).is_dir() for folder in superseded_dirs
    )


def test_growth_metrics_match_files_on_disk(spark, warehouse):
    assert growth(warehouse.store).collect() == []
    import_store(
        warehouse.store,
        facts(
            spark, fact(), fact(hs2="01"), fact("2024-02"), fact("a b+c/é%"), fact(None)
        ),
    )
    merge_batches(warehouse.store, batches(spark, ("a", 1, *fact(hs2="02"))))

    main(["growth", "--warehouse", str(Path(warehouse.site_dir).parent)])

    _, *rows = csv.reader(
        Path(warehouse.audit_dir, "store_growth.csv").read_text().splitlines()
    )
    first_commit, second_commit = ([int(value) for value in row] for row in rows)
    assert (first_commit[:6], second_commit[:6]) == (
        [1, 4, 5, 0, 5, 5],
        [2, 1, 3, 2, 6, 8],
    )
    total_bytes = sum(
        file.stat().st_size for file in Path(warehouse.store.path).rglob("*.parquet")
    )
    (superseded_file,) = Path(*warehouse.store.superseded_folders()).glob("*.parquet")
    assert second_commit[-2:] == [
        total_bytes - superseded_file.stat().st_size,
        total_bytes,
    ]
