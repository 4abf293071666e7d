"""Small synthetic input tables that consist mostly of edge cases.

Low-cardinality values cause key collisions and tied totals; nulls, duplicates and malformed values are common.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from quayside.schemas import TABLE_SCHEMAS
from tests.support import month, write_table, make_zip

CODES = [
    None,
    "BR",
    "BR",
    "br",
    "NA",
    "XU",
    "XU",
    "Él",
    "",
    *(f"Q{letter}" for letter in "ABCDEFGHIJKLMNOPQRSTUV"),
]
PROVINCES = [
    None,
    None,
    "",
    " ",
    "None",
    "nOnE",
    "NaN",
    "nan",
    "<NA>",
    "ZZ",
    "GA",
    "GA",
    " GA",
    "GA\t",
    "ga",
    "TC",
]
CHAPTERS = [1, 9, 27, 77, 84, 85, 98, 99]
VALUES = [0, 0, 1, 1, 5, 5, 5, 10, -5, -10, 100, 6_000_000_000]
NUMERIC_STRINGS = [
    "7",
    " 12 ",
    "+3",
    "12.7",
    "-3.9",
    ".5",
    "5.",
    "1.5e3",
    "25E-1",
    "1e19",
]
RAW_VALUE_STRINGS = [None, "", "n/a", "NaN", "1,200", *NUMERIC_STRINGS]
BATCH_NAMES = [
    "2026-09-12_simple.parquet",
    "2026-09-13_2025_exp_1.parquet",
    "2026-10-10_2025_exp_1.parquet",
    "2026-10-10_2025_exp_2.parquet",
    "2026-10-10_2026_imp_2024_exp_.parquet",
    "2026-11-01_fixes.parquet",
]
NOON = datetime(2026, 11, 10, 12, tzinfo=timezone.utc)


def write_empty_tables(data_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    store_rows = _make_store_rows(rng)
    tables = {
        "import_lines": _lines(rng, 10, [2019, 2020, 2022, 2024, 2025, 2026]),
        "export_lines": [
            row[:4] + row[5:]
            for row in _lines(rng, 8, [2018, 2020, 2022, 2024, 2025, 2026])
        ],
        "domestic_lines": _lines(rng, 2, [2018, 2022, 2023, 2024, 2025, 2026]),
        "control_lines": _make_control_rows(rng),
        "trade_archives": _make_archive_rows(rng),
        "trade_facts": store_rows,
        "staged_facts": _make_staged_rows(rng, store_rows),
        "legacy_rows": _make_legacy_rows(rng),
        "country_lines": [
            (year, line_no, line)
            for year in (2020, 2025, 2026)
            for line_no, line in enumerate(_make_country_file_lines(year))
        ],
        "hs_names": [
            ("01", 'Live, "fresh"'),
            ("09", "Café\nthé"),
            ("84", "Machines"),
            ("85", "Machines"),
        ]
        + [("840001", "Pumps"), ("090000", "x" * 3000)],
        "province_names": [("GA", "Gaspé"), ("ZZ", "In transit")],
        "store_controls": _make_store_control_rows(store_rows),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)
    return str(data_dir)


def _random_period(rng: random.Random, year: int) -> int:
    return rng.choice(
        [year * 100 + 1, year * 100 + 9, year * 100 + 10, (year - 1) * 100 + 10]
    )


def _lines(
    rng: random.Random, hs_digits: int, years: list[int], num_rows: int = 1500
) -> list[tuple]:
    def random_hs_code() -> int | None:
        if rng.random() < 0.1:
            return rng.choice([None, 10**hs_digits, 0])
        return int(
            f"{rng.choice(CHAPTERS):02d}000{rng.randint(0, 1)}0{rng.randint(0, 1)}00"[
                :hs_digits
            ]
        )

    def make_line(year: int) -> tuple:
        partner = rng.choice(CODES[: rng.choice([5, 15])])
        value = rng.choice([None, *VALUES])
        return (
            year,
            _random_period(rng, year),
            random_hs_code(),
            partner,
            rng.choice(PROVINCES),
            None,
            value,
        )

    rows = [make_line(rng.choice(years)) for _ in range(num_rows)]
    return rows + rows[: num_rows // 10]


def _make_control_rows(rng: random.Random) -> list[tuple]:
    releases = [
        (2020, "Export"),
        (2021, "Import"),
        (2025, "Import"),
        (2025, "Export"),
        (2026, "Import"),
    ]
    rows = [
        (
            year,
            flow,
            _random_period(rng, year) + rng.randint(0, 1),
            rng.choice(PROVINCES),
            rng.choice([None, *VALUES]),
        )
        for year, flow in rng.choices(releases, k=200)
    ]
    return [
        *rows,
        (2022, "Import", 202201, None, None),
        (2024, "Export", 202401, "GA", 0),
    ]


def _make_fact_row(rng: random.Random) -> tuple:
    date = rng.choice(
        [
            "2018-12",
            "2020-01",
            "2020-09",
            "2022-10",
            "2024-10",
            "2025-01",
            "2025-09",
            "2026-09",
        ]
    )
    flow = rng.choice(["Import", "Import", "Export", "Export", "Re-export"])
    code = rng.choice(CODES)
    name = rng.choice(
        [
            None,
            f"Land {code}",
            f"Land {code}",
            f"New {code}",
            "Shared" if code in CODES[:5] else None,
        ]
    )
    chapter = rng.choice(
        [None, *(f"{n:02d}" for n in [*CHAPTERS, *CHAPTERS, *range(30, 46)])]
    )
    lacks_province = flow == "Export" and date < "2023"
    province = rng.choice([None, " ", "None"] if lacks_province else PROVINCES)
    if rng.random() < 0.1:
        chapter = code = province = None
    return date, flow, chapter, code, name, province, rng.choice(VALUES)


def _make_forecast_series(rng: random.Random) -> list[tuple]:
    """Build a monthly series per partner, each long enough to forecast and covering a different edge case."""

    def seasonal_value(index: int) -> int:
        return round(
            1e6
            * math.exp(
                0.01 * index + 0.3 * math.sin(index * math.pi / 6) + rng.gauss(0, 0.08)
            )
        )

    series_by_partner = {
        "LA": {index: seasonal_value(index) for index in range(-3, 58)},
        "LB": {
            index: 0 if index == 15 else seasonal_value(index) for index in range(70)
        },
        "LC": {
            index: -1 if index == 54 else seasonal_value(index) for index in range(59)
        },
        "LD": {index: 100 + index % 12 for index in range(57)},
        "LE": {
            index: 7 if index == 60 else seasonal_value(index)
            for index in range(61)
            if index not in (5, 30)
        },
        "LF": {index: seasonal_value(index) for index in range(55)},
        "LG": {index: 10 ** rng.randint(0, 13) for index in range(57)},
    }
    return [
        (month(index), "Import", "27", code, f"Land {code}", "GA", value)
        for code, series in series_by_partner.items()
        for index, value in series.items()
    ]


def _make_store_rows(rng: random.Random) -> list[tuple]:
    rows = (
        [_make_fact_row(rng) for _ in range(1200)]
        + _make_forecast_series(rng)
        + [("2026-12", "Re-export", *[None] * 4, 3)]
    )
    return list({(*row[:4], row[5]): row for row in rows}.values())


def _make_staged_rows(rng: random.Random, store_rows: list[tuple]) -> list[tuple]:
    rows = []
    for batch_name in BATCH_NAMES:
        landed_at = NOON + timedelta(days=rng.randint(0, 4))
        for row_no in range(1, 200):
            base_row = (
                rng.choice(store_rows[:300])
                if rng.random() < 0.7
                else _make_fact_row(rng)
            )
            partner = base_row[4] if rng.random() < 0.8 else "Renamed"
            value = rng.choice([None, base_row[6], *VALUES])
            rows.append(
                (
                    batch_name,
                    row_no,
                    landed_at + timedelta(days=row_no % 2),
                    *base_row[:4],
                    partner,
                    base_row[5],
                    value,
                )
            )
    rows.append(
        (BATCH_NAMES[2], 900, NOON, "2026-10", "Export", "84", "BR", "Land BR", "TC", 4)
    )
    return rows + rows[::7]


def _make_store_control_rows(store_rows: list[tuple]) -> list[tuple]:
    rows = [
        (*row[:3], row[6] or None)
        for row in store_rows
        if row[1] != "Re-export" and row[:2] != ("2024-10", "Export")
    ]
    return [*rows, *rows[::50], ("2026-11", "Import", None, None)]


def _make_legacy_rows(rng: random.Random) -> list[tuple]:
    flows = [
        "import",
        "IMPORT",
        "export",
        "Export",
        " import",
        "re-export",
        "net Balance",
        "",
    ]
    partners = [None, " Land BR", "LAND BR", *(f"Land {code}" for code in CODES)]
    rows = [
        (
            batch_name,
            row_no,
            rng.choice(["2020-01", "2020-09"]),
            *map(rng.choice, (flows, partners, RAW_VALUE_STRINGS)),
            "x",
        )
        for batch_name in ("2026-09-01_old.parquet", "2026-10-15_old.parquet")
        for row_no in range(1, 400)
    ]
    return rows + rows[::9]


def _make_country_file_lines(year: int) -> list[str]:
    return [
        f"Partner codes, edition {year}",
        "",
        "BR 351   198801 999912 Brazil          Brésil",
        'NA\t448\t199001\t200012\tNamibia,  "South"\t\t\tNamibie',
        "XU 1 198801 202112 Old name   Ancien",
        f"XU 1 202201 999912 Union of {year} ",
        "XU 1 2022 999912 Short date",
        "QA 7 198801 999912    ",
        "br 9 198801 999912 Lower case",
        " QB 9 198801 999912 Indented",
    ]


def _make_archive_rows(rng: random.Random) -> list[tuple]:
    def make_detail_csv(hs_digits: int, year: int) -> str:
        rows = [
            [*fields, value]
            for _, *fields, _, value in _lines(rng, hs_digits, [year], 60)
        ]
        rows += [
            [None, 1, "BR", "GA", 5],
            [year * 100 + 1, "x", "BR", "GA", "1.5"],
            [year * 100 + 1, 1],
        ]
        header = rng.choice(
            [
                f"YearMonth,HS{hs_digits},Country,Province,Value",
                '\ufeffMois,hs,Pays,État,"Valeur, $"',
            ]
        )
        csv_lines = (
            ",".join("" if field is None else f'"{field}"' for field in row)
            for row in rows
        )
        return rng.choice(["\n", "\r\n"]).join([header, *csv_lines, "", ""])

    def make_control_csv(year: int) -> str:
        return f"Valeur,Value in thousands,MOIS\n20,1,{year}01\n,1,{year}02\n9,1,\n"

    def make_country_file(year: int) -> bytes:
        text = "\r\n".join(
            [
                "QD 1 198801 999912 First line",
                *_make_country_file_lines(year + rng.randint(0, 99)),
            ]
        )
        return text.encode("utf-8-sig") + b"\nQC 1 198801 999912 Bad \xff byte"

    files = []
    for year in (2018, 2024, 2025, 2025, 2026, 2026):
        import_members = {
            "r/ODPFN014_1.csv": make_detail_csv(10, year),
            "ODPFN014_2.csv": make_detail_csv(10, year),
            "CtyDesc": make_country_file(year),
        }
        files += [
            (
                f"Imp_{year}.zip",
                make_zip(import_members | {"ODPFN022.csv": make_control_csv(year)}),
            ),
            (
                f"Exp_{year}.zip",
                make_zip(
                    {"ODPFN017_1.txt": "x", "ODPFN017_1.csv": make_detail_csv(8, year)}
                ),
            ),
            (
                f"DomExp_{year}.zip",
                make_zip(
                    {
                        "ODPFN018_202012N.csv": "x",
                        "ODPFN020_1.csv": make_detail_csv(2, year),
                    }
                ),
            ),
        ]
    # Synthetic archives that are deliberately corrupt or malformed.
    files += [
        ("Imp_2023.zip", files[0][1][:-40]),
        (
            "Exp_2023.zip",
            make_zip(
                {
                    "ODPFN017_1.csv": make_detail_csv(8, 2023),
                    "ODPFN021.csv": make_control_csv(2023),
                }
            ),
        ),
        (
            "Imp_2025.zip",
            make_zip(
                {
                    "ODPFN014_1.csv": make_detail_csv(10, 2025).encode() + b"\xff",
                    "CtyDesc": make_country_file(2025),
                }
            ),
        ),
        (
            "Imp_2026.zip",
            make_zip(
                {
                    "odpfn014_1.csv": make_detail_csv(10, 2026),
                    "ODPFN022.csv": make_control_csv(2026),
                }
            ),
        ),
        (
            "Exp_2026.zip",
            make_zip({"ODPFN017_1.csv": "Year,HS8,Country,Country\n202601,1,BR,XU\n"}),
        ),
    ]
    return [
        (n, name, NOON + timedelta(hours=rng.randint(0, 99)), data)
        for n, (name, data) in enumerate(files, 1)
    ]
