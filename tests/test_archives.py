"""Tests for ZIP archive ingestion, checked against a simple in-memory reference implementation."""

from __future__ import annotations

import csv
import io
import random
import re
import zipfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.plans import extract
from quayside.plans.feeds import zip_feed_source
from quayside.queries import ingest, jobs, quality, streams
from quayside.schemas import FEEDS, IMPORTS, TABLE_SCHEMAS, TOTAL_EXPORTS
from quayside.sources import archives, headers, unzip
from quayside.sources.store import Warehouse
from quayside.sources.tables import table_path
from quayside.streaming.feeds import follow_archives
from tests.support import (
    arrow_table,
    assert_same_table,
    to_multiset,
    connect_duckdb,
    create_df,
    run_queries,
    write_table,
    make_zip,
)

HEADER = "Year,HS,Country,Province,Value\n"
ALL_KINDS = unzip.DETAIL, unzip.CONTROL, unzip.COUNTRY


def _match_header(header: str, hs_digits: int) -> str | None:
    patterns = {
        "ym": "year|mois",
        "hs_raw": f"^hs|hs{hs_digits}",
        "country_code": "country|pays",
        "province": "province",
        "state": "tat",
        "value_cad": "value|valeur",
    }
    return next(
        (
            name
            for name, pattern in patterns.items()
            if re.search(pattern, header.lower())
        ),
        None,
    )


def _parse_field(record: list[str], position: int | None, is_numeric: bool):
    value = record[position] if position is not None and position < len(record) else ""
    if is_numeric:
        return int(value) if re.fullmatch(r"[+-]?\d+", value) else None
    return value or None


def _open(archive: dict) -> dict:
    """Parse an entire archive in memory and return its status and contents."""
    feed_name, year = archive["file_name"].removesuffix(".zip").split("_")
    feed = next(feed for feed in FEEDS if feed.name == feed_name)
    parsed = dict(
        id=archive["archive_id"],
        feed=feed,
        year=int(year),
        status="unreadable",
        detail=None,
        control=None,
    )
    parsed |= dict(lookup=None, header=[], lines=[], controls=[], countries=[])
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
        patterns = (
            rf"{feed.detail_token}.*\.csv$",
            rf"{feed.control_token}.*\.csv$",
            "CtyDesc",
        )
        detail, control, lookup = (
            next((n for n in zip_file.namelist() if re.search(p, n)), None)
            for p in patterns
        )
        header, *records = _read_csv_member(zip_file, detail)
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return parsed
    parsed |= dict(detail=detail, control=control, lookup=lookup, header=header)
    positions = {
        _match_header(text, feed.digits): n
        for n, text in reversed(list(enumerate(header)))
    }
    if not {"ym", "hs_raw", "country_code", "value_cad"} <= positions.keys():
        return parsed | dict(status="bad_header" if detail else "no_detail")

    columns = {
        "ym": True,
        "hs_raw": True,
        "country_code": False,
        "province": False,
        "value_cad": True,
    }
    parsed["lines"] = [
        tuple(
            _parse_field(r, positions.get(c), is_numeric)
            for c, is_numeric in columns.items()
        )
        for r in records
    ]
    header, *records = _read_csv_member(zip_file, control)
    control_positions = [
        [n for n, text in enumerate(header) if re.search(p, text.lower())]
        for p in ("year|mois", "value|valeur")
    ]
    if all(control_positions):
        parsed["controls"] = [
            tuple(
                _parse_field(record, matches[0], True) for matches in control_positions
            )
            for record in records
        ]
    if lookup and feed == IMPORTS:
        parsed["countries"] = (
            zip_file.read(lookup).decode("utf-8-sig", "replace").splitlines()
        )
    return parsed | dict(status="accepted")


def _read_csv_member(zip_file: zipfile.ZipFile, member: str | None) -> list[list[str]]:
    text = zip_file.read(member).decode("utf-8-sig") if member else ""
    return [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]


@pytest.fixture(scope="module")
def opened(data_dir) -> list[dict]:
    rows = (
        pq.read_table(table_path(data_dir, "trade_archives"))
        .sort_by("archive_id")
        .to_pylist()
    )
    return [_open(row) for row in rows]


@pytest.fixture(scope="module")
def unpacked(opened, empty_dir):
    """Expose the archive contents as feed tables in DuckDB, so that the feed SQL can run against them."""
    tables = defaultdict(list)
    for archive in opened:
        feed, year = archive["feed"], archive["year"]
        for ym, hs_code, partner, province, value in archive["lines"]:
            if ym is not None:
                tables[feed.table].append(
                    (
                        year,
                        ym,
                        hs_code,
                        partner,
                        *[province] * feed.has_province,
                        None,
                        value,
                    )
                )
        tables["control_lines"] += [
            (year, feed.flow, ym, None, value)
            for ym, value in archive["controls"]
            if ym
        ]
        numbered_lines = enumerate(archive["countries"], len(tables["country_lines"]))
        tables["country_lines"] += [
            (year, line_no, line) for line_no, line in numbered_lines
        ]
    connection = connect_duckdb(empty_dir)
    for name, rows in tables.items():
        connection.from_arrow(arrow_table(rows, TABLE_SCHEMAS[name])).create_view(name)
    return connection


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, pa.Table]:
    pipeline_queries = (
        streams.stream_archive_ingest,
        jobs.first_load,
        ingest.ingest_archives,
        ingest.archive_reconciliation,
    )
    reader_queries = (
        ingest.archive_detail_rows,
        ingest.archive_validation,
        ingest.archive_header_layouts,
    )
    return run_queries(spark, data_dir, *pipeline_queries, *reader_queries)


def test_detail_rows(results, opened):
    expected = [
        (archive["id"], row_no, archive["feed"].name, archive["year"], *line)
        for archive in opened
        for row_no, line in enumerate(archive["lines"], 1)
    ]
    assert to_multiset(results["archive_detail_rows"]) == to_multiset(expected)


def test_validation(results, opened):
    expected = [
        (a["id"], a["feed"].name, a["year"], a["status"], a["detail"])
        + (
            len(a["lines"]) if a["status"] == "accepted" else None,
            bool(a["control"]),
            bool(a["lookup"]),
        )
        for a in opened
    ]
    assert to_multiset(results["archive_validation"]) == to_multiset(expected)


def test_header_layouts(results, opened):
    years_by_header = defaultdict(list)
    for archive in opened:
        for header in set(archive["header"]):
            years_by_header[
                archive["feed"].name,
                header,
                _match_header(header, archive["feed"].digits),
            ].append(archive["year"])
    expected = [
        (*key, len(years), min(years), max(years))
        for key, years in years_by_header.items()
    ]
    assert to_multiset(results["archive_header_layouts"]) == to_multiset(expected)


UNPACKED_EQUIVALENTS = {
    "archive_reconciliation": quality.RECONCILE_MONTHLY_SQL,
    "ingest_archives": ingest.INGEST_FEEDS_SQL,
    "stream_archive_ingest": ingest.INGEST_FEEDS_SQL,
    "first_load": jobs.MONTHLY_UPDATE_SQL,
}


@pytest.mark.parametrize("name", UNPACKED_EQUIVALENTS)
def test_zipped_feeds_match_unpacked_feeds(results, unpacked, name):
    assert_same_table(results[name], pa.table(unpacked.sql(UNPACKED_EQUIVALENTS[name])))


@pytest.mark.parametrize("irregular_at", [None, 0, 90_000])
def test_large_member_is_fully_read_with_or_without_ragged_rows(spark, irregular_at):
    records = [[202401, n, "NA", f'line\n"{n}",', n] for n in range(120_000)]
    if irregular_at is not None:
        records[irregular_at : irregular_at + 2] = [
            [202401, 1],
            [202401, 2, "", "ON", 3, "extra"],
        ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    zip_bytes = make_zip(
        {"ODPFN014_1.csv": "\N{BYTE ORDER MARK}" + HEADER + buffer.getvalue() + "\r\n"}
    )
    archive_df = create_df(
        spark,
        [(1, "Imp_2024.zip", zip_bytes)],
        "archive_id bigint, file_name string, zip_bytes binary",
    )

    actual = (
        archives.detail_rows(archives.unpack(archive_df))
        .select("row_no", *headers.CSV_FIELDS)
        .toArrow()
    )

    expected = [
        (n, *(None if f == "" else f for f in (r + [None] * 3)[:5]))
        for n, r in enumerate(records, 1)
    ]
    assert [
        tuple(row.values()) for row in actual.sort_by("row_no").to_pylist()
    ] == expected


def test_quoted_crlf_is_preserved_across_buffer_boundaries(spark):
    # With an odd record length and this many records, a CRLF spans a boundary for every power-of-two size up to 1 MiB.
    record = '2024,1,BR,"O\r\nN",5\n'
    num_records = 2**20 + 1
    zip_bytes = make_zip({"ODPFN014_1.csv": HEADER + record * num_records})
    archive_df = create_df(
        spark,
        [(1, "Imp_2024.zip", zip_bytes)],
        "archive_id bigint, file_name string, zip_bytes binary",
    )
    provinces = (
        archives.detail_rows(archives.unpack(archive_df))
        .select("province")
        .toArrow()["province"]
    )
    assert len(record) % 2 and provinces.value_counts().to_pylist() == [
        {"values": "O\r\nN", "counts": num_records}
    ]


def test_member_corrupted_at_end_yields_no_rows(spark, tmp_path):
    # Deliberately corrupt the last value in a way that only the checksum detects.
    large_zip = make_zip(
        {
            "ODPFN014_1.csv": HEADER
            + "202401,1,BR,ON,5\n" * 50_000
            + "202401,1,BR,ON,777\n"
        },
        0,
    )
    valid_zip = make_zip({"ODPFN014_1.csv": HEADER + "202401,1,BR,ON,3\n"})
    numbered_zips = enumerate([large_zip.replace(b",777", b",778"), valid_zip])
    write_table(
        tmp_path,
        "trade_archives",
        [
            (archive_id, "Imp_2024.zip", None, zip_bytes)
            for archive_id, zip_bytes in numbered_zips
        ],
    )
    actual = run_queries(
        spark, str(tmp_path), ingest.archive_detail_rows, ingest.archive_reconciliation
    )
    assert actual["archive_detail_rows"]["value_cad"].to_pylist() == [3]
    assert actual["archive_reconciliation"]["detail_total"].to_pylist() == [3]


def test_reads_only_members_used_by_feed_once_each(monkeypatch):
    # The country file is corrupted on purpose.
    members = {
        "ODPFN017_1.csv": HEADER,
        "ODPFN014_1.csv": HEADER,
        "ODPFN021.csv": "Year,Value",
        "CtyDesc": "sound",
    }
    zip_bytes = make_zip(members, 0).replace(b"sound", b"wrong")
    opened = []
    original_open = zipfile.ZipFile.open
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda *args: opened.append(args[1].filename) or original_open(*args),
    )

    def read_status(feed) -> str:
        return list(unzip.read_archive(io.BytesIO(zip_bytes), feed, ALL_KINDS))[-1][
            "verdict"
        ]["status"]

    assert read_status(TOTAL_EXPORTS) == unzip.ACCEPTED and opened == [
        "ODPFN017_1.csv",
        "ODPFN021.csv",
    ]
    assert read_status(IMPORTS) == unzip.UNREADABLE


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archive_is_fully_read_or_rejected(compression):
    members = {
        "ODPFN014_1.csv": HEADER + "202401,1,BR,ON,5\n" * 9,
        "ODPFN022.csv": "Year,Value\n1,2",
        "CtyDesc": "x",
    }
    valid_zip = make_zip(members, compression)
    rng = random.Random(0)
    for _ in range(3000):
        # Deliberately corrupt bytes at a random offset.
        corrupt_zip = bytearray(valid_zip)
        offset = rng.randrange(len(valid_zip))
        corrupt_zip[offset : offset + rng.choice([1, 1, 1, 4, 50])] = rng.randbytes(
            rng.choice([1, 1, 1, 0, 4])
        )
        *chunks, last_chunk = unzip.read_archive(
            io.BytesIO(corrupt_zip), IMPORTS, ALL_KINDS
        )
        line_count = sum(
            len(chunk["lines"]) for chunk in chunks if chunk["kind"] == unzip.DETAIL
        )
        status = last_chunk["verdict"]["status"]
        assert (
            line_count == 9
            if status == unzip.ACCEPTED
            else status == unzip.UNREADABLE or not chunks
        )


def test_extract_quarantines_invalid_archives_and_reports_skipped_years(
    warehouse, tmp_path
):
    landing_files = {
        "Imp_2024.zip": make_zip(
            {"ODPFN014_1.csv": HEADER + "202401,901110000,NA,ON,5\n"}
        ),
        "Exp_2024.zip": make_zip({"ODPFN017_1.csv": HEADER}),
        "7_Exp_2025.zip": b"not a ZIP file",
        "8_Imp_2025.zip": make_zip({"ODPFN014_1.csv": HEADER + "202501,1,BR,ON,5\n"}),
        "9_Notes_2025.zip": make_zip({"readme.txt": ""}),
        "10_Imp_2018.zip": b"never opened, because its year is not asked for",
    }
    (tmp_path / "landing").mkdir()
    for name, content in landing_files.items():
        (tmp_path / "landing" / name).write_bytes(content)

    for _ in range(2):
        result = extract.extract(
            zip_feed_source(str(tmp_path / "landing")), warehouse, [2024, 2025, 2026]
        )

    assert result == extract.Extraction(staged_years=[2024], skipped_years=[2025, 2026])
    assert to_multiset(warehouse.staging.read()) == to_multiset(
        [(2024, "2024-01", "Import", "09", "NA", "Other (NA)", "ON", 5)]
    )
    assert to_multiset(warehouse.quarantine.read()) == to_multiset(
        [
            (
                7,
                "Exp",
                2025,
                "unreadable",
                f"file:{tmp_path}/landing/7_Exp_2025.zip",
                None,
            ),
            (
                9,
                "Notes",
                2025,
                "unknown_feed",
                f"file:{tmp_path}/landing/9_Notes_2025.zip",
                None,
            ),
        ]
    )


def test_multi_gigabyte_archive_is_read_in_batch_and_streaming(spark, tmp_path):
    (landing_dir := tmp_path / "landing é%20").mkdir()
    (landing_dir / "Exp_2024.zip").write_bytes(make_zip({"ODPFN017_1.csv": HEADER}))
    (landing_dir / "2_Exp_2024.zip").touch()
    with open(landing_dir / "Imp_2024.zip", "wb") as file:
        # Write a sparse file: the skipped range uses no disk space, and ZIP allows arbitrary leading bytes.
        file.seek(3 << 30)
        file.write(make_zip({"ODPFN014_1.csv": HEADER + "202401,1,BR,ON,5\n"}))
    batch_warehouse, stream_warehouse = (
        Warehouse.at(spark, str(tmp_path / name)) for name in ("batch", "stream")
    )

    extract.extract(zip_feed_source(str(landing_dir)), batch_warehouse)
    follow_archives(str(landing_dir), stream_warehouse, str(tmp_path / "job"))

    for warehouse in (batch_warehouse, stream_warehouse):
        assert to_multiset(warehouse.staging.read(), "value_cad") == to_multiset([(5,)])
        assert to_multiset(
            warehouse.quarantine.read(), "archive_id", "status"
        ) == to_multiset([(2, "unreadable")])


@pytest.mark.parametrize(
    "query", [ingest.archive_detail_rows, ingest.archive_validation]
)
def test_rejected_archive_table_rows_are_quarantined_with_zip_bytes(
    spark, warehouse, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(ingest, "empty_warehouse", lambda _: warehouse)
    query(spark, odd_dir)
    rows = pq.read_table(table_path(odd_dir, "trade_archives")).to_pylist()
    archives_with_status = [
        (row["archive_id"], _open(row)["status"], row["zip_bytes"]) for row in rows
    ]
    quarantined = to_multiset(
        warehouse.quarantine.read(), "archive_id", "status", "zip_bytes"
    )
    assert quarantined == to_multiset(
        [archive for archive in archives_with_status if archive[1] != "accepted"]
    )
