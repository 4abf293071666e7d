"""Tests that incremental updates read and write only changed partitions and match a full recompute."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pytest

from quayside.cli import main
from quayside.plans.extract import extract
from quayside.plans.feeds import FeedSource, parquet_feed_source
from quayside.plans.forecast import publish_forecast
from quayside.plans.merge import (
    import_store,
    merge_batches,
    merge_delivery,
    merge_staged,
)
from quayside.plans.publish import publish_reports
from quayside.plans.summary import partner_sums, product_sums
from quayside.plans.update import run_monthly_update
from quayside.schemas import BATCH_COLUMNS
from quayside.settings import Settings
from quayside.sources.files import HadoopFileSystem
from quayside.sources.names import LabelLookups
from quayside.sources.versioned import NULL_PARTITION, VersionedTable
from tests.support import (
    to_multiset,
    batches,
    fact,
    facts,
    create_df,
    month,
    write_table,
)


def write_release(feed_dir: Path, import_value: int, export_value: int) -> FeedSource:
    write_table(
        feed_dir,
        "import_lines",
        [(2021, 202101, 8400000000, "BR", "ON", None, import_value)],
    )
    write_table(
        feed_dir, "export_lines", [(2021, 202101, 84000000, "BR", None, export_value)]
    )
    return parquet_feed_source(str(feed_dir))


def read_published_files(site_dir: str | Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(site_dir).glob("*/[a-z]*")}


def test_incremental_update_skips_unchanged_partitions_and_matches_full_publish(
    spark, warehouse, tmp_path
):
    history = [
        fact(month(n), flow, value=n + 1)
        for n in range(24)
        for flow in ("Import", "Export")
    ]
    edge_cases = [
        fact(None),
        fact(month(3), "Re-export"),
        fact(month(4), hs2=None, code=None, name=None, province=" nan"),
    ]
    import_store(warehouse.store, facts(spark, *history, *edge_cases))
    for summary_factory in (partner_sums, product_sums):
        summary_factory(warehouse).refresh()
    original_files = {
        file: file.read_bytes()
        for file in Path(warehouse.store.path).rglob("*.parquet")
    }
    merge_batches(
        warehouse.store,
        batches(spark, ("fix", 1, *fact(month(5), name="Brasil", value=999))),
    )
    for file in original_files:
        # Corrupt the file so that the test fails if the update reads it.
        file.write_bytes(b"not Parquet")
    lookups = LabelLookups.default(spark)
    settings = Settings(now=datetime(2021, 3, 1), name_partners=True)

    extraction = run_monthly_update(
        write_release(tmp_path / "feeds", 50, 60), warehouse, lookups, settings
    )

    for file, content in original_files.items():
        file.write_bytes(content)
    publish_reports(warehouse.facts(), lookups, str(tmp_path / "whole"), settings)
    publish_forecast(warehouse.facts(), str(tmp_path / "whole"), settings)
    assert (extraction.staged_years, extraction.skipped_years) == ([2021], [])
    assert len(read_published_files(warehouse.site_dir)) == 21 and read_published_files(
        warehouse.site_dir
    ) == read_published_files(tmp_path / "whole")


def test_nothing_is_published_without_a_store(warehouse):
    main(["publish", "--warehouse", str(Path(warehouse.site_dir).parent)])
    assert read_published_files(warehouse.site_dir) == {}


def test_refresh_ignores_aggregates_left_by_failed_metadata_write(spark, warehouse):
    def fail_write(*_):
        raise RuntimeError("made-up failure")

    summary = product_sums(warehouse)
    import_store(warehouse.store, facts(spark, fact("2024-01")))
    summary.refresh()
    merge_batches(warehouse.store, batches(spark, ("a", 1, *fact("2024-02", value=2))))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(HadoopFileSystem, "write_record", fail_write)
        summary.refresh()
    assert to_multiset(summary.read(), "date", "value_cad") == to_multiset(
        [("2024-01", 1), ("2024-02", 2)]
    )
    warehouse.store.replace(facts(spark), ["2024-02"])
    assert to_multiset(summary.refresh(), "date", "value_cad") == to_multiset(
        [("2024-01", 1)]
    )


def test_unchanged_restaged_batch_reuses_files_and_is_merged_again(
    spark, warehouse, tmp_path
):
    extract(write_release(tmp_path / "first", 5, 6), warehouse)
    merge_staged(warehouse, datetime(2021, 3, 1))
    merge_batches(
        warehouse.store, batches(spark, ("fix", 1, *fact("2021-01", value=999)))
    )
    versions_before = warehouse.staging.versions()

    for _ in range(2):
        extract(write_release(tmp_path / "revised", 5, 7), warehouse)

    assert [
        batch
        for batch, _ in warehouse.staging.versions().items() - versions_before.items()
    ] == ["2021_exp"]
    assert len(warehouse.staging.commits()) == 2
    merge_staged(warehouse, datetime(2021, 4, 1))
    assert to_multiset(warehouse.facts(), "trade_type", "value_cad") == to_multiset(
        [("Import", 5), ("Export", 7)]
    )


def test_partition_is_unchanged_only_if_row_multisets_match(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "name string, value bigint", "name")
    common_rows = [
        ("same", 1),
        ("same", 1),
        ("same", None),
        (None, 2),
        ("fewer", 1),
        ("more", 1),
        ("not asked", 1),
    ]
    table.replace(
        create_df(
            spark,
            [*common_rows, ("fewer", 1), ("revised", 1), ("emptied", 1)],
            table.schema,
        )
    )
    incoming_df = create_df(
        spark, [*common_rows, ("more", 1), ("revised", None), ("new", 1)], table.schema
    )
    requested_partitions = [
        "same",
        NULL_PARTITION,
        "fewer",
        "more",
        "revised",
        "emptied",
        "new",
        "absent",
    ]
    assert table.repeated_partitions(incoming_df, requested_partitions) == {
        "same",
        NULL_PARTITION,
    }


def test_late_and_duplicate_batches_rewrite_only_changed_partitions(spark, warehouse):
    def make_batch(batch_id: str, n_rows: int) -> list[tuple]:
        rng = random.Random(batch_id)
        column_choices = (
            [None, *map(month, range(4))],
            ["Export"],
            ["84", None],
            [None],
            ["Peru", None],
            [None],
            range(9),
        )
        return [
            (batch_id, row_no, *map(rng.choice, column_choices))
            for row_no in range(n_rows)
        ]

    expected, changed_months = {}, []
    for rows in (
        make_batch("b", 20),
        make_batch("b", 20),
        make_batch("a", 12),
        make_batch("c", 2),
        make_batch("a", 12) + make_batch("d", 1),
        [],
    ):
        previous = dict(expected)
        for row in rows:
            _, _, date, _, hs2, _, country_name, *_ = row
            key = date, hs2, None if hs2 else country_name
            expected[key] = max(expected.get(key, row), row)

        changed_months.append(merge_delivery(warehouse.store, batches(spark, *rows)))

        assert to_multiset(warehouse.store.read(), *BATCH_COLUMNS) == to_multiset(
            list(expected.values())
        )
        assert changed_months[-1] == {
            date or NULL_PARTITION
            for (date, *_), _ in expected.items() - previous.items()
        }
    assert (
        not changed_months[1]
        and changed_months[2]
        and len(warehouse.store.commits()) == sum(map(bool, changed_months))
    )
