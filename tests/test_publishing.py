"""Tests that verify published files by reading them back without Spark."""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col, get, lit, when

from quayside.operators import reports
from quayside.plans.merge import import_store, merge_batches
from quayside.plans.publish import (
    MonthlyRollup,
    dataset_path,
    publish_product_reports,
    publish_reports,
    read_published_products,
)
from quayside.queries import jobs, products
from quayside.queries import reports as report_queries
from quayside.settings import Settings
from quayside.sources.exports import write_csv, write_json
from quayside.sources.names import LabelLookups
from quayside.sources.tables import read_table
from tests.support import (
    to_multiset,
    batches,
    connect_duckdb,
    fact,
    facts,
    create_df,
    lines,
)

PARTNER_DATASETS = ["monthly", "countries", "countries_monthly"]
PRODUCT_DATASETS = ["commodities", "commodities_monthly"]
PROVINCE_DATASETS = [
    "provinces",
    "provinces_commodities",
    "provinces_monthly",
    "provinces_commodities_monthly",
]
LIST_DATASETS = PARTNER_DATASETS + PRODUCT_DATASETS + PROVINCE_DATASETS


def read_published_dataset(site_dir: Path, name: str) -> list | dict:
    """Return a dataset's parsed JSON, asserting that it is compact and matches the CSV."""
    text = Path(dataset_path(str(site_dir), name, "json")).read_text("utf-8")
    content = json.loads(text)
    assert text == json.dumps(content, separators=(",", ":"), ensure_ascii=False)
    records = [content] if isinstance(content, dict) else content
    expected_csv_rows = [
        {key: "" if value is None else str(value) for key, value in record.items()}
        for record in records
    ]
    with open(
        dataset_path(str(site_dir), name, "csv"), encoding="utf-8", newline=""
    ) as file:
        reader = csv.DictReader(file)
        assert reader.fieldnames and list(reader) == expected_csv_rows
    return content


def query_expected_rows(data_dir: str, name: str) -> list[dict]:
    table = pa.table(
        connect_duckdb(data_dir).sql(
            getattr(report_queries, f"REPORT_{name.upper()}_SQL")
        )
    )
    sort_keys = [
        (column, "ascending")
        for column in ("date", "position")
        if column in table.column_names
    ]
    return (
        table.sort_by(sort_keys)
        .select([column for column in table.column_names if column != "position"])
        .to_pylist()
    )


def test_published_files_match_report_rows_and_order(spark, data_dir, tmp_path):
    publish_reports(
        read_table(spark, data_dir, "trade_facts"),
        LabelLookups.read(spark, data_dir),
        str(tmp_path),
        Settings(),
    )
    for name in LIST_DATASETS:
        assert json.dumps(read_published_dataset(tmp_path, name)) == json.dumps(
            query_expected_rows(data_dir, name)
        )
    expected_metadata = report_queries.report_metadata(spark, data_dir).first().asDict()
    assert read_published_dataset(tmp_path, "metadata") | {
        "last_updated": ""
    } == expected_metadata | {"last_updated": ""}


def test_publish_metrics_match_reports_and_totals_reconcile(spark, data_dir):
    def compute_metrics(rows: list[dict]) -> tuple:
        return (
            len(rows),
            sum(row["imports"] for row in rows),
            sum(row["exports"] for row in rows),
        )

    metrics = {
        name: compute_metrics(query_expected_rows(data_dir, name))
        for name in LIST_DATASETS
    } | {"metadata": (1, None, None)}
    expected = [
        (name, file_format, *values)
        for name, values in metrics.items()
        for file_format in ("json", "csv")
    ]
    assert to_multiset(jobs.publish_reports(spark, data_dir)) == to_multiset(expected)
    assert (
        metrics["monthly"][1:]
        == metrics["commodities"][1:]
        == metrics["provinces_monthly"][1:]
    )


def test_metadata_matches_store_and_has_current_timestamp(spark, data_dir):
    statement = """
        SELECT min(date), max(date), count(*), sum(value_cad) FILTER (trade_type = 'Export' AND province IS NOT NULL),
               sum(value_cad) FILTER (trade_type = 'Export' AND province IS NULL)
        FROM trade_facts"""
    (row,) = report_queries.report_metadata(spark, data_dir).collect()
    assert [row[2:]] == connect_duckdb(data_dir).sql(statement).fetchall()
    assert row.data_source and re.fullmatch(r"[\d-]{10}T[\d:]{8}Z", row.last_updated)
    assert abs(
        datetime.fromisoformat(row.last_updated) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


def test_legacy_store_overwrites_unsupported_reports_with_empty_datasets(
    spark, tmp_path
):
    lookups = LabelLookups.default(spark)
    settings = Settings(now=datetime.fromisoformat("2026-03-01T01:00+02:00"))
    assert publish_reports(None, lookups, str(tmp_path), settings) == {} and not list(
        tmp_path.iterdir()
    )
    publish_reports(
        facts(spark, fact(hs2="98", province=None)), lookups, str(tmp_path), settings
    )
    assert (
        read_published_dataset(tmp_path, "commodities")[0]["commodity"]
        == "Special transactions (CA)"
    )
    assert (
        read_published_dataset(tmp_path, "provinces")[0]["name"]
        == "Unspecified (re-exports)"
    )

    legacy_df = create_df(
        spark,
        [("2020-01", "IMPORT", "12.7")],
        "month string, flow string, value_cad string",
    )
    publish_reports(legacy_df, lookups, str(tmp_path), settings)

    assert read_published_dataset(tmp_path, "countries") == [
        {"partner": "Unknown", "imports": 12, "exports": 0, "total": 12}
    ]
    assert all(
        read_published_dataset(tmp_path, name) == []
        for name in PRODUCT_DATASETS + PROVINCE_DATASETS
    )
    assert read_published_dataset(tmp_path, "metadata") == {
        "last_updated": "2026-02-28T23:00:00Z",
        "data_source": settings.data_source,
        "first_period": "2020-01",
        "last_period": "2020-01",
        "total_rows": 1,
    }


def test_commodities_report_uses_existing_commodity_column(spark):
    store_df = facts(spark, fact(code="A", value=2), fact(code="B"))

    def build_report(commodity):
        labelled_df = reports.prepare_report_facts(
            store_df.withColumn("commodity", commodity)
        )
        return reports.commodities(labelled_df, LabelLookups.default(spark).hs)

    assert not build_report(lit("Total")).collect()
    custom_commodity = when(col("country_code") == "A", "Tea").otherwise("Total")
    assert to_multiset(
        build_report(custom_commodity), "commodity", "position"
    ) == to_multiset([("Tea", 1), ("Total", 2)])


def test_product_reports_preserve_order_and_overwrite_only_their_own_files(
    spark, tmp_path
):
    (unrelated_file := tmp_path / "json" / "monthly.json").parent.mkdir()
    unrelated_file.write_text("[]")
    special_chars_name = ' Tea, "fine"\r\nand é '
    names_df = create_df(
        spark, [("09", special_chars_name), ("84", "")], "code string, name string"
    )
    store_df = facts(spark, fact(value=1), fact(hs2="09", value=2))
    lines_df = lines(
        spark,
        ("Exp", 2024, 202401, 9011100, "BR", None, 4),
        ("Imp", 2024, 202401, 1, "BR", None, 3),
    )

    schemas = publish_product_reports(store_df, lines_df, names_df, str(tmp_path))

    assert [
        list(row.values()) for row in read_published_dataset(tmp_path, "hs2_summary")
    ] == [
        ["09", special_chars_name, 2, 0, 2],
        ["84", "", 1, 0, 1],
    ]
    assert [
        row["hs"] for row in read_published_dataset(tmp_path, "products_top100")
    ] == ["0901.11.00", "0000.00.00 01"]
    published_df = read_published_products(spark, str(tmp_path), schemas).filter(
        "dataset = 'hs2_summary'"
    )
    assert to_multiset(published_df, "position", "code", "name") == to_multiset(
        [(1, "09", special_chars_name), (2, "84", "")] * 2
    )
    publish_product_reports(
        store_df.limit(0), lines_df.limit(0), names_df, str(tmp_path)
    )
    assert [read_published_dataset(tmp_path, name) for name in schemas] == [
        [],
        [],
    ] and unrelated_file.read_text() == "[]"


def test_top_products_query_result_matches_published_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(products, "work_folder", lambda *_: str(tmp_path))
    result_df = (
        products.products_top100(spark, odd_dir).orderBy("position").drop("position")
    )
    assert read_published_dataset(tmp_path, "products_top100") == [
        row.asDict() for row in result_df.collect()
    ]


def test_rollup_recomputes_only_changed_months(spark, warehouse, tmp_path):
    import_store(warehouse.store, facts(spark, fact(value=1), fact("2024-02", value=2)))
    rollup = MonthlyRollup(warehouse.store, str(tmp_path / "rollup"))
    rollup.refresh()
    # Corrupt the unchanged month so that recomputing it would fail.
    next(Path(warehouse.store.path).rglob("date=2024-02/*.parquet")).write_bytes(
        b"not Parquet"
    )
    merge_batches(warehouse.store, batches(spark, ("a", 1, *fact(value=5))))
    assert to_multiset(rollup.refresh(), "date", "value_cad") == to_multiset(
        [("2024-01", 5), ("2024-02", 2)]
    )


def test_json_and_csv_round_trip_multiple_partitions_and_special_characters(
    spark, tmp_path
):
    texts = [
        "a,b",
        'say "hi"',
        "two\nlines",
        "carriage\rreturn",
        " padded\t",
        "back\\slash",
        "#hash",
        "é←",
        None,
    ]
    text_col = get(lit(texts), (col("id") % len(texts)).cast("int"))
    df_with_empty_partitions = spark.range(0, 300, numPartitions=12).filter(
        "id NOT BETWEEN 100 AND 149 AND id < 275"
    )
    df = df_with_empty_partitions.withColumn("text", text_col)
    write_json(df, dataset_path(str(tmp_path), "awkward", "json"))
    write_csv(df, dataset_path(str(tmp_path), "awkward", "csv"))
    assert read_published_dataset(tmp_path, "awkward") == [
        row.asDict() for row in df.collect()
    ]
