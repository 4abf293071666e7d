"""Tests for the CLI and session helpers."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest

from quayside.cli import main
from quayside.session import get_checkpoint_dir
from quayside.sources.store import read_store
from quayside.sources.tables import table_path
from tests.support import to_multiset, fact, write_table, make_zip


def test_individual_jobs_publish_same_output_as_update(spark, odd_dir, tmp_path):
    def run_job(root: str, job: str, *options: str) -> None:
        main([job, "--warehouse", str(tmp_path / root), *options])

    def read_site_files(root: str) -> dict:
        return {
            path.name: path.read_bytes()
            for path in (tmp_path / root / "site").glob("*/[a-z]*")
        }

    now_args = ("--now", "2026-11-15")
    load_args = ("--feeds", odd_dir, "--first-year", "2025")
    for root in ("whole", "steps"):
        run_job(root, "import", "--parquet", table_path(odd_dir, "trade_facts"))
    run_job(
        "whole", "update", *load_args, *now_args, "--partner", "LA", "--horizon", "3"
    )
    run_job("steps", "extract", *load_args, *now_args)
    run_job("steps", "merge", *now_args)
    run_job("steps", "reports", *now_args)
    run_job("steps", "forecast", *now_args, "--partner", "LA", "--horizon", "3")

    assert len(read_site_files("whole")) == 21 and read_site_files(
        "whole"
    ) == read_site_files("steps")
    assert (
        len(
            json.loads(read_site_files("whole")["forecast.json"])["series"]["imports"][
                "forecast"
            ]
        )
        == 3
    )
    with pytest.raises(SystemExit):
        run_job("whole", "import", "--parquet", table_path(odd_dir, "trade_facts"))


def test_merges_batch_files_from_directory(spark, tmp_path):
    write_table(tmp_path / "raw", "trade_facts", [fact(value=1), fact(value=2)])
    main(["merge", "--warehouse", str(tmp_path), "--batches", str(tmp_path / "raw")])
    assert to_multiset(read_store(spark, str(tmp_path / "store"))) == to_multiset(
        [fact(value=2)]
    )


def test_products_reconciliation_and_retention(spark, tmp_path, capsys):
    def run_job(job: str, *options: object) -> None:
        main([job, "--warehouse", str(tmp_path), *map(str, options)])

    write_table(tmp_path / "raw", "trade_facts", [fact(value=2)])
    write_table(tmp_path, "store_controls", [("2024-01", "Import", "84", 8)])
    detail_csv = "Year,HS,Country,Value\n202401,901110000,BR,5"
    (tmp_path / "raw" / "Imp_2024.zip").write_bytes(
        make_zip({"ODPFN014_1.csv": detail_csv})
    )
    for _ in range(2):
        run_job("merge", "--batches", tmp_path / "raw")
    run_job("products", "--archives", tmp_path / "raw")
    run_job("reconcile", "--controls", tmp_path / "store_controls.parquet")
    run_job("superseded")

    assert (
        json.loads((tmp_path / "site/json/products_top100.json").read_bytes())[0]["hs"]
        == "0901.11.00 00"
    )
    assert (
        (tmp_path / "audit/store_reconciliation.csv")
        .read_text()
        .endswith("\nImport,2024-01,2,8,6,75.0,1\n")
    )
    assert [
        line.rpartition("/")[2] for line in capsys.readouterr().out.splitlines()
    ] == ["date=2024-01"]


def test_lists_and_runs_builtin_queries(spark, tmp_path, capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "report_monthly" in descriptions and all(
        description.endswith(".") for description in descriptions.values()
    )

    write_table(tmp_path, "trade_facts", [fact(value=3)])
    main(
        [
            "query",
            "report_monthly",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [("2024-01", 3, 0, -3)]
    )


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError):
        get_checkpoint_dir(make_cluster_session({}))
