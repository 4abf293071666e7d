"""Edge-case tests for the column expressions."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from quayside.functions import codes, money, months, text
from tests.support import create_df


def assert_expression_results(spark, column_fn, data_type: str, cases: dict) -> None:
    result_df = create_df(
        spark, [(value,) for value in cases], f"value {data_type}"
    ).select(column_fn(col("value")))
    assert dict(zip(cases, (row[0] for row in result_df.collect()))) == cases


def test_parse_dollars_truncates_numeric_strings_and_defaults_to_zero(spark):
    valid_cases = {
        "12.7": 12,
        "-3.9": -3,
        "1.5e3": 1500,
        " +7\t": 7,
        "5.": 5,
        ".5e1": 5,
        "25E-1": 2,
        "0.00123e5": 123,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            ".",
            "e5",
            "abc",
            "1,200",
            "NaN",
            "inf",
            "$5",
            "1d",
            "0x10",
            "5 (est.)",
        ],
        0,
    )
    assert_expression_results(
        spark, money.parse_dollars, "string", valid_cases | invalid_cases
    )


def test_parse_dollars_preserves_int64_precision(spark):
    cases = {
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": 0,
        "9007199254740993": 9007199254740993,
        "0." + "9" * 60: 0,
        "0" * 60 + "42": 42,
        "1e2147483647": 0,
        "1e99999999999999999999": 0,
    }
    assert_expression_results(spark, money.parse_dollars, "string", cases)


def test_parse_dollars_truncates_floating_point_values(spark):
    assert_expression_results(
        spark,
        money.parse_dollars,
        "double",
        {12.7: 12, -3.9: -3, 2.5e10: 25 * 10**9, float("inf"): 0, None: 0},
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{0,21}\.?[0-9]{0,21}(e[+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_dollars_matches_decimal_arithmetic(spark, raw_values):
    def truncate(value: str) -> int:
        try:
            integer_part = int(Decimal(value))
        except InvalidOperation:
            return 0
        return integer_part if -(2**63) <= integer_part < 2**63 else 0

    assert_expression_results(
        spark,
        money.parse_dollars,
        "string",
        {value: truncate(value) for value in raw_values},
    )


def test_clamp_dollars_clamps_to_range_and_rounds_half_to_even(spark):
    cases = {
        -4.0: 0,
        2.5: 2,
        3.5: 4,
        float("nan"): 0,
        float("inf"): int(money.MAX_AMOUNT),
    }
    assert_expression_results(spark, money.clamp_dollars, "double", cases)


def test_formats_and_shifts_months_and_periods(spark):
    assert_expression_results(
        spark,
        months.month_of_period,
        "int",
        {202601: "2026-01", 99912: "0999-12", None: None},
    )
    assert_expression_results(
        spark,
        lambda month: months.shift_month(month, -11),
        "string",
        {"2026-05": "2025-06", "2026-12": "2026-01"},
    )
    assert_expression_results(
        spark,
        lambda month: months.shift_month(month, 1),
        "string",
        {"2026-12": "2027-01", "soon": None},
    )
    assert_expression_results(
        spark,
        lambda ym: months.shift_period(ym, -13),
        "int",
        {202601: 202412, 202612: 202511},
    )


def test_hs_codes_are_zero_padded_and_formatted(spark):
    def extract_chapter(code):
        return when(
            codes.hs_fits_width(code, 10),
            codes.format_hs_code(codes.hs_prefix(code, 10, 2), 2),
        )

    assert_expression_results(
        spark,
        extract_chapter,
        "bigint",
        {
            901110000: "09",
            9999999999: "99",
            0: "00",
            10**10: None,
            -1: None,
            None: None,
        },
    )
    assert_expression_results(
        spark,
        codes.hs_display,
        "string",
        {"09011100": "0901.11.00", "0901110020": "0901.11.00 20"},
    )


def test_province_functions_apply_distinct_missing_value_rules(spark):
    assert_expression_results(
        spark,
        codes.clean_province,
        "string",
        {"nan": None, "<NA>": None, "NaN": "NaN", " ON": " ON", None: None},
    )
    missing_cases = dict.fromkeys([None, "", " \t", "None", " nOnE ", "NaN"], "ZZ")
    assert_expression_results(
        spark,
        codes.province_bucket,
        "string",
        missing_cases | {" ON\t": "ON", "on\xa0": "on", "<NA>": "<NA>"},
    )
    assert_expression_results(
        spark,
        codes.has_province,
        "string",
        {None: False, "\t": False, "None": False, "none": True, "nan": True},
    )


def test_only_the_first_character_is_capitalized(spark):
    assert_expression_results(
        spark,
        text.capitalize,
        "string",
        {"IMPORT": "Import", "net Balance": "Net balance", " Ex": " ex", "": ""},
    )
