"""Test the built-in queries on small synthetic datasets with hand-calculated expected results.

The reference SQL and the implementation could share the same logic error. These examples check the rules
independently: tie-breaking, null keys, window boundaries, medians and rounding.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.queries import (
    dashboard,
    forecasts,
    jobs,
    products,
    quality,
    reports,
    store,
)
from quayside.schemas import TABLE_SCHEMAS
from tests.support import to_multiset, fact, month, write_table

EXAMPLES: dict[str, tuple[Callable, dict[str, list[tuple]], list[tuple]]] = {}
COFFEE, PUMPS = 901110000, 8413000000
COFFEE_8 = 9011100
JAN, FEB = "2026-01-01_a", "2026-02-01_b"


def example(query: Callable, expected: list[tuple], **tables: list[tuple]) -> None:
    EXAMPLES[query.__name__] = query, tables, expected


def export_fact(date: str = "2024-01", **fields) -> tuple:
    return fact(date, "Export", **fields)


def line(value, hs=COFFEE, code="BR", province="ON", ym=202401, year=2024) -> tuple:
    """Build an `import_lines` row, or a `domestic_lines` row when `hs` is an HS chapter."""
    return year, ym, hs, code, province, None, value


def export_line(value, hs=COFFEE_8, code="BR", ym=202401, year=2024) -> tuple:
    return year, ym, hs, code, None, value


def legacy_row(row_no: int, flow: str, partner: str | None, value: str) -> tuple:
    return FEB, row_no, "2024-01", flow, partner, value, None


def batch(batch_id: str, *rows: tuple) -> list[tuple]:
    return [(batch_id, row_no, None, *row) for row_no, row in enumerate(rows, 1)][::-1]


example(
    dashboard.overview,
    [
        ("nation", "All", 11, 50, 61, 39, 1),
        ("province", "ZZ", 0, 50, 50, 50, 1),
        ("province", "ON", 11, 0, 11, -11, 2),
    ]
    + [
        ("partner", name, 1, 0, 1, -1, rank)
        for rank, name in enumerate("BCDEFGHIJK", 1)
    ],
    trade_facts=[fact(code=name, name=name, province=" ON") for name in "aBCDEFGHIJK"]
    + [
        export_fact(name=None, province="NaN", value=50),
        fact(flow="Re-export", value=999),
    ],
)
example(
    dashboard.period_breakdowns,
    [
        ("partner", "Brazil", 2, 0, 2),
        ("chapter", "84", 2, 0, 2),
        ("province", "ON", 2, 0, 2),
    ]
    + [
        ("partner", None, 0, 4, 4),
        ("chapter", None, 0, 4, 4),
        ("province", "ZZ", 0, 4, 4),
    ],
    trade_facts=[fact("2023-06"), fact("2023-07", value=2), fact("2025-07")]
    + [export_fact("2025-06", hs2=None, name=None, province=None, value=4)],
)
example(
    dashboard.monthly_trend,
    [
        ("2023-01", 8, 0, -8, None, None, None, None, None),
        ("2023-12", 0, 5, 5, None, None, None, None, None),
        ("2024-01", 10, 1, -9, 10, -4, -14, 25.0, None),
    ],
    trade_facts=[
        fact("2023-01", value=8),
        export_fact("2023-12", value=5),
        fact(value=10),
        export_fact(),
    ],
)
example(
    dashboard.partner_profile,
    [
        ("BR", "2023-01", 1, 0, 1, -1, 1, 0.25),
        ("BR", "2023-12", 0, 2, 2, 2, 3, 1.0),
        ("BR", "2024-01", 0, -8, -8, -8, -6, None),
    ],
    trade_facts=[
        fact("2023-01"),
        fact("2023-01", code=None, value=3),
        export_fact("2023-12", name="Brasil", value=2),
    ]
    + [export_fact(value=-8)],
)
example(
    dashboard.chapter_shares,
    [
        ("Import", "84", "Machines", 2, 1, 0.5, 0.5),
        ("Import", "09", "HS 09", 1, 2, 0.25, 0.75),
        ("Import", "77", "HS 77", 1, 3, 0.25, 1.0),
        ("Export", "84", "Machines", 0, 1, None, None),
    ],
    trade_facts=[
        fact(hs2="77"),
        fact(hs2="09"),
        fact(value=2),
        fact(hs2=None, value=99),
        export_fact(value=0),
    ],
    hs_names=[("84", "Machines")],
)
# The median of the market sizes 10, 20, 30 and 40 is 25, and the partner's overall share is 20/100.
example(
    dashboard.opportunity_matrix,
    [
        ("BR", "01", 10, 0, 0.0, 0.2, "marginal"),
        ("BR", "02", 20, 4, 0.2, 0.2, "niche"),
        ("BR", "03", 30, 3, 0.1, 0.2, "opportunity"),
        ("BR", "04", 40, 13, 0.325, 0.2, "stronghold"),
    ],
    trade_facts=[
        fact(hs2=f"0{n}", value=value)
        for n, value in {2: 4, 3: 3, 4: 13, 5: -7}.items()
    ]
    + [
        fact(hs2=f"0{n}", code=None, value=value)
        for n, value in {1: 10, 2: 16, 3: 27, 4: 27}.items()
    ],
)
example(
    dashboard.partner_strengths,
    [
        ("BR", "09", "HS 09", 5, 0, 5, 1),
        ("BR", "84", "HS 84", 5, 9, -4, 2),
        ("BR", "01", "HS 01", 0, 99, -99, 3),
    ],
    trade_facts=[
        export_fact(value=3),
        export_fact(province=None, value=2),
        fact(value=9),
        export_fact(hs2="09", value=5),
    ]
    + [fact(hs2="01", value=99), export_fact(code=None), export_fact(hs2=None)],
)
example(
    dashboard.province_demand,
    [("ON", f"0{n}", f"HS 0{n}", 1, n, 0.1, 10, 0.25) for n in range(1, 6)],
    trade_facts=[fact(hs2=f"0{n}") for n in range(6, 0, -1)]
    + [
        fact(hs2=None, province="ON\t", value=4),
        fact(hs2=None, province="QC", value=30),
        export_fact(value=99),
    ],
)
example(
    dashboard.trade_cube,
    [
        (
            n,
            None if n & 8 else 2024,
            None,
            None if n & 2 else "84",
            None if n & 1 else "ZZ",
            1,
            2,
        )
        for n in range(16)
    ],
    trade_facts=[
        fact(code=None, province=""),
        export_fact("2024-12", code=None, province=None, value=2),
        fact(flow="Other"),
    ],
)
example(
    dashboard.growth_contributions,
    [
        ("Import", "BR", "84", 6, 8, -2, -25.0, -25.0),
        ("Import", None, "84", 4, 0, 4, None, 50.0),
    ],
    trade_facts=[
        fact("2022-06", value=99),
        fact("2022-07", value=3),
        fact("2023-06", value=5),
    ]
    + [
        fact("2023-07", value=6),
        fact("2024-06", code=None, value=4),
        fact("2024-09", "Re-export"),
    ],
)
example(
    dashboard.reexport_share,
    [
        (2023, "BR", "84", 0, 5, None),
        (2024, "BR", "84", 10, -2, -0.25),
        (2024, None, "84", 0, 3, 1.0),
    ],
    trade_facts=[
        export_fact("2023-01", province="None", value=5),
        export_fact(value=10),
        export_fact(province=None, value=-2),
    ]
    + [export_fact(code=None, province="ZZ", value=3), fact("2023-01")],
)
example(
    reports.hs2_summary,
    [
        ("84", "Machines", 0, 2, 2, 1),
        ("85", "Machines", 2, 0, 2, 2),
        ("77", "HS 77", 0, 0, 0, 3),
    ],
    trade_facts=[
        fact(hs2="85", value=2),
        export_fact(value=2),
        fact(flow="Re-export", hs2="77", value=9),
        fact(hs2=None),
    ],
    hs_names=[("84", "Machines"), ("85", "Machines")],
)

example(
    products.products_top100,
    [("0901.11.00", "Coffee", 0, 6, 6, 1), ("0901.11.00 00", "Coffee", 6, 0, 6, 2)]
    + [(f"8413.00.00 {n:02d}", "HS 841300", 1, 0, 1, n + 3) for n in range(98)],
    import_lines=[
        line(3),
        line(3),
        line(None),
        line(99, 10**10),
        *(line(1, PUMPS + n) for n in range(99, -1, -1)),
    ],
    export_lines=[export_line(6), export_line(99, 10**8)],
    hs_names=[("090111", "Coffee")],
)
example(
    products.subheading_balance,
    [(2023, None, "090111", 3, 10, 7), (2024, "br", "090111", 0, 0, 0)],
    import_lines=[
        line(1, code=None, ym=202312),
        line(2, COFFEE + 9999, None, ym=202301),
        line(None, code="br"),
    ],
    export_lines=[
        export_line(10, COFFEE_8 + 99, None, ym=202312),
        export_line(99, None),
    ],
)
example(
    products.partner_top_products,
    [("BR", "Import", str(PUMPS + n), "HS 841300", 1, 0.05, n + 1) for n in range(10)]
    + [("BR", "Export", "09011100", "HS 090111", -4, None, 1)],
    import_lines=[
        line(99, code=None),
        *(line(1, PUMPS + n) for n in range(19, -1, -1)),
    ],
    export_lines=[export_line(-4)],
)
example(
    products.product_market_finder,
    [
        ("090111", 20, 5, 0.25, "XU", 3, "ON", 10),
        ("841300", 0, 0, None, None, None, "ZZ", 0),
    ],
    import_lines=[
        line(5),
        line(3, code="br"),
        line(2, code="XU"),
        line(1, code="XU", province=""),
    ]
    + [line(9, code=None, province=None), line(None, PUMPS, province="nan")],
)
example(
    products.supplier_concentration,
    [(2023, "090111", 3, 10, 0.36, "BR", 0.4)],
    import_lines=[
        line(value, code=code, ym=202312)
        for code, value in {"XU": 4, "BR": 4, "br": 2, None: 9}.items()
    ]
    + [line(5, code="QQ", ym=202301), line(-5, code="QQ", ym=202302), line(0)],
)
# The latest valid line is an export in 2024-06, so the comparison periods start in 2022-07 and 2023-07.
example(
    products.new_and_lost_products,
    [("BR", "Import", 1, 1, 1, 7, 3, -4)],
    import_lines=[
        line(9, 1, ym=202206),
        line(7, 1, ym=202307),
        line(3, 2, ym=202207),
        line(-1, 2),
    ]
    + [line(5, 3, ym=202306), line(1, 3), line(1, None, ym=202412)],
    export_lines=[export_line(1, code=None, ym=202406)],
)
example(
    products.dominant_lanes,
    [
        ("0901110000", "BR", "ON", 9_986, 10_000),
        ("8413000000", None, " on", 10, 10_000),
    ],
    import_lines=[
        line(9_986),
        line(-500),
        line(4, code="XU"),
        *[line(5, PUMPS, None, " on")] * 2,
        line(777, None),
    ],
)

REVISION_TABLES = {
    "trade_facts": [
        fact(value=1),
        fact(code=None, province=None, value=2),
        fact(code="XU", value=4),
        fact("2023-01"),
    ],
    "staged_facts": batch(
        FEB,
        fact(value=7),
        fact(code=None, province=None, value=2),
        fact(code="QQ", value=None),
    )
    + batch(JAN, fact(value=99), fact(name="Brasil", value=5))
    + batch("2026-02-01_c", fact(value=7), export_fact("2024-02", value=3)),
}
example(
    store.revision_impact,
    [("2024-01", "Import", 1, 1, 1, 7, 13, 6), ("2024-02", "Export", 1, 0, 0, 0, 3, 3)],
    **REVISION_TABLES,
)
example(
    store.revision_history,
    [
        (*fact(value=1), 1, None, JAN),
        (*fact(name="Brasil", value=5), 2, JAN, FEB),
        (*fact(value=7), 3, FEB, None),
    ]
    + [
        (*fact(code=None, province=None, value=2), 1, None, None),
        (*fact(code="QQ", value=0), 1, FEB, None),
    ]
    + [(*export_fact("2024-02", value=3), 1, "2026-02-01_c", None)],
    **REVISION_TABLES,
)
example(
    store.monthly_vintages,
    [("2026-01-01", "2023-01", 1, 0), ("2026-01-01", "2024-01", 11, 0)]
    + [
        ("2026-02-01", "2023-01", 1, 0),
        ("2026-02-01", "2024-01", 13, 0),
        ("2026-02-01", "2024-02", 0, 3),
    ],
    **REVISION_TABLES,
)
example(
    store.withdrawn_keys,
    [(*fact(), "2026-02-01")],
    trade_facts=[
        fact(),
        fact(code=None, province=None),
        fact(code="XU"),
        export_fact(),
        fact("2023-01"),
    ],
    staged_facts=batch("2026-01-01_2024_imp_1", fact())
    + batch("2026-02-01_2024_imp_1", fact(code=None, province=None, value=None))
    + batch("2026-02-01_2024_imp_2023_imp_", fact(code="XU", value=0))
    + batch("2026-03-01_fixes", fact()),
)
example(
    store.legacy_overlap,
    [("2024-01", "Import", "Brazil", 12, 3, 2)],
    trade_facts=[fact(value=1), fact(hs2="09", value=2), export_fact()],
    legacy_rows=[
        legacy_row(1, "IMPORT", "Brazil", "12.9"),
        legacy_row(2, "export", "Peru", "1"),
    ],
)
example(
    store.merge_imported_store,
    [
        fact(hs2=None, code=None, name=name, province=None, value=value)
        for name, value in {"Peru": 2, None: 0}.items()
    ],
    legacy_rows=[
        legacy_row(10, "import", "Peru", "2"),
        legacy_row(9, "Import", "Peru", "3"),
        legacy_row(1, "import", None, "11"),
    ],
    staged_facts=batch(
        JAN, fact(hs2=None, code=None, name=None, province=None, value=None)
    ),
)

example(
    quality.reconcile_summary,
    [("Import", 10, 8, -2, -25.0, 2), ("Export", 3, 0, None, None, 0)],
    import_lines=[
        line(5),
        line(4, year=2025),
        line(1, ym=202402),
        line(99, None, ym=202403),
    ],
    export_lines=[export_line(3)],
    control_lines=[
        *[(2024, "Import", 202401, None, 4)] * 2,
        (2024, "Export", 202401, None, None),
    ],
)
# Differences of 1/800 and 3/800 are 0.125% and 0.375%; half-even rounding gives 0.12 and 0.38.
example(
    quality.reconcile_provinces,
    [
        ("Import", "2024-01", "ON", 799, 800, 1, 0.12),
        ("Import", "2024-01", "QC", 797, 800, 3, 0.38),
        ("Import", "2024-01", "on", 2, 0, -2, -200.0),
    ],
    import_lines=[line(799), line(797, province="QC "), line(2, province="on")]
    + [line(9, province=""), line(9, year=2025)],
    domestic_lines=[line(9, 9)],
    control_lines=[
        (2024, "Import", 202401, province, 800) for province in (" ON", "QC", None)
    ],
)
example(
    quality.store_reconciliation,
    [
        ("Import", "2024-01", 5, 5, 0, 0.0, 2),
        ("Import", "2024-02", 1, 0, -1, -100.0, 1),
        ("Import", "2024-03", 0, 0, 0, 0.0, 0),
        ("Export", "2024-01", 1, None, None, None, None),
    ],
    trade_facts=[fact(), fact("2024-02"), export_fact(), fact(flow="Re-export")],
    staged_facts=batch(JAN, fact(value=5)),
    store_controls=[("2024-01", "Import", "84", 2)] * 2
    + [("2024-01", "Import", None, 1), ("2024-03", "Import", "84", None)],
)
example(
    quality.additivity_audit,
    [("2024-01", 10, 15, 17, 13, -2, 7), ("2024-02", 0, 0, 0, 0, 0, 0)],
    export_lines=[
        export_line(10),
        export_line(None, ym=202402),
        export_line(99, None, ym=202403),
    ],
    domestic_lines=[
        line(6, 9),
        line(2, 9, province="None"),
        line(7, 84),
        line(99, 100),
    ],
)
example(
    quality.completeness_audit,
    [
        ("Import", "2024-01", "dropped_code", 2, 3),
        ("Import", "2024-01", "special_chapter", 1, 4),
        ("Import", "2024-01", "unresolved_country", 3, 8),
        ("Import", "2024-01", "ordinary", 1, 16),
    ],
    import_lines=[
        line(1, None),
        line(2, 99 * 10**9),
        line(4, 98 * 10**8, None),
        line(16, 98 * 10**7),
    ]
    + [line(8, code="br"), line(None, code=None), line(0, year=2025)],
    country_lines=[(2024, 1, "BR 351 198801 999912 Brazil")],
)

LATE_LINES = {
    "import_lines": [
        line(5),
        line(6),
        line(2, year=2025),
        line(30, PUMPS),
        line(99, year=2026),
    ],
    "export_lines": [export_line(8), export_line(99, None, year=2025)],
}
example(
    quality.late_line_overwrites, [("2024-01", "Import", 1, 43, 32, 11)], **LATE_LINES
)
example(
    jobs.full_reprocess,
    [(2024, "Import", 1, 1, 1, 130, 132), (2024, "Export", 0, 1, 0, 0, 8)],
    trade_facts=[fact(value=30), fact(code=None, value=100)],
    **LATE_LINES,
)
example(
    jobs.backfill_export_provinces,
    [(2024, "ZZ", 11, 1), (2024, "ON", 0, 8)],
    trade_facts=[
        export_fact(hs2="09", province=None, value=10),
        export_fact(province="None"),
        export_fact("2023-01", province="nan"),
    ],
    domestic_lines=[line(8, 9)],
    **LATE_LINES,
)
example(
    jobs.incremental_report_refresh,
    [("2024-01", f"P{n:02d}", 1, 0, 1) for n in (*range(19), 20)]
    + [("2024-02", "P20", 0, 0, 0)],
    trade_facts=[fact(code=f"P{n}", name=f"P{n:02d}") for n in range(21)],
    staged_facts=batch(JAN, fact("2024-02", "Re-export", code="P20", name="P20")),
)


def _add_december_peak_example() -> None:
    """Register a seasonal adjustment example with a December peak.

    Every 12-month window sums to 1,200. The 36-month series gives each calendar month exactly the two seasonal
    ratios required.
    """
    monthly_values = {month(n): 210 if n % 12 == 11 else 90 for n in range(36)}
    expected = []
    for n, (date, value) in enumerate(monthly_values.items()):
        trend = 100.0 if 6 <= n < 30 else None
        expected += [
            ("BR", series, date, value, trend, value / 100, 100.0)
            for series in ("imports", "total")
        ]
        expected.append(("BR", "exports", date, 0, trend and 0.0, None, None))
    fact_rows = [fact(date, value=value) for date, value in monthly_values.items()]
    example(forecasts.seasonal_adjustment, expected, trade_facts=fact_rows)


_add_december_peak_example()


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by query name."""

    def run_example(name: str, data_dir) -> list[tuple]:
        query, tables, _ = EXAMPLES[name]
        for table in TABLE_SCHEMAS:
            write_table(data_dir, table, tables.get(table, []))
        rows = query(spark, str(data_dir)).collect()
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(name, results):
    assert to_multiset(results[name].result()) == to_multiset(EXAMPLES[name][2])
