"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

FACT_COLUMNS = "date, trade_type, hs2, country_code, country_name, province, value_cad"
FACT_KEY = "date, trade_type, hs2, country_code, province"
MERGE_KEY = (
    f"{FACT_KEY}, CASE WHEN hs2 IS NULL AND country_code IS NULL THEN country_name END"
)

IMPORTS_SUM = "coalesce(sum(value_cad) FILTER (trade_type = 'Import'), 0)::BIGINT"
EXPORTS_SUM = "coalesce(sum(value_cad) FILTER (trade_type = 'Export'), 0)::BIGINT"
FLOW_SUMS = f"{IMPORTS_SUM} AS imports, {EXPORTS_SUM} AS exports"
FLOW_TOTALS = f"{FLOW_SUMS}, {IMPORTS_SUM} + {EXPORTS_SUM} AS total"
VALUE_SUM = "coalesce(sum(value_cad), 0)::BIGINT"

STRIPPED_PROVINCE = r"regexp_replace(province, '^\s+|\s+$', '', 'g')"
PROVINCE_CODE = f"CASE WHEN lower({STRIPPED_PROVINCE}) NOT IN ('', 'none', 'nan') THEN {STRIPPED_PROVINCE} ELSE 'ZZ' END"
CLEAN_PROVINCE = "CASE WHEN province NOT IN ('nan', '<NA>') THEN province END"
PERIOD_MONTH = "printf('%04d-%02d', ym // 100, ym % 100)"
NAME_OR_OTHER = (
    "coalesce(country_name, 'Other (' || coalesce(country_code, 'nan') || ')')"
)


def add_months(month: str, offset: int | str) -> str:
    """Build an expression that adds `offset` months to a `YYYY-MM` value."""
    return f"strftime(({month} || '-01')::DATE + to_months(({offset})::INT), '%Y-%m')"


def hs_label(code: str) -> str:
    """Build an expression that looks up an HS chapter or subheading name, falling back to `HS <code>`."""
    return f"coalesce((SELECT n.name FROM hs_names n WHERE n.code = {code}), 'HS ' || coalesce({code}, 'None'))"


def same(left: str, right: str, join_keys: str) -> str:
    """Build a null-safe join condition between two tables on the given keys."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}"
        for key in join_keys.split(", ")
    )


def feed_lines(
    table: str, trade_type: str, digits: int, province_expr: str = "province"
) -> str:
    """Build SQL for a feed's lines with their month and zero-padded HS code (null if invalid)."""
    code_expr = f"hs{digits}::VARCHAR"
    return f"""
        SELECT archive_year, ym, {PERIOD_MONTH} AS date, '{trade_type}' AS trade_type,
               CASE WHEN length({code_expr}) <= {digits} THEN lpad({code_expr}, {digits}, '0') END AS hs_code,
               country_code, {province_expr} AS province, value_cad
        FROM {table}"""


def valid_lines(lines_sql: str) -> str:
    """Build SQL that filters `feed_lines` to non-null HS codes and adds chapter and subheading columns."""
    return f"(SELECT *, hs_code[:2] AS hs2, hs_code[:6] AS hs6 FROM ({lines_sql}) WHERE hs_code IS NOT NULL)"


RAW_IMPORT_LINES = feed_lines("import_lines", "Import", 10)
RAW_EXPORT_LINES = feed_lines("export_lines", "Export", 8, "NULL::VARCHAR")
IMPORT_LINES = valid_lines(RAW_IMPORT_LINES)
EXPORT_LINES = valid_lines(RAW_EXPORT_LINES)
DOMESTIC_LINES = valid_lines(feed_lines("domestic_lines", "Export", 2))
NATIONAL_LINES = valid_lines(f"{RAW_IMPORT_LINES} UNION ALL {RAW_EXPORT_LINES}")


def traded_facts(store: str) -> str:
    """Build SQL for a store's import and export rows, with the normalized province code and trade year."""
    return f"""(
        SELECT *, {PROVINCE_CODE} AS code, date[:4]::INT AS trade_year
        FROM {store} WHERE trade_type IN ('Import', 'Export'))"""


TRADED_FACTS = traded_facts("trade_facts")

STORED_ROWS = f"SELECT NULL::VARCHAR AS batch_name, NULL::BIGINT AS row_no, {FACT_COLUMNS} FROM trade_facts"
STAGED_ROWS = """
    SELECT batch_name, row_no, date, trade_type, hs2, country_code, country_name, province,
           coalesce(value_cad, 0) AS value_cad
    FROM staged_facts"""
LEGACY_ROWS = r"""
    SELECT batch_name, row_no, month AS date, upper(flow[:1]) || lower(flow[2:]) AS trade_type,
           NULL::VARCHAR AS hs2, NULL::VARCHAR AS country_code, partner AS country_name,
           NULL::VARCHAR AS province,
           coalesce(CASE WHEN regexp_full_match(value_cad, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                         THEN try_cast(trunc(try_cast(value_cad AS DECIMAL(38, 18))) AS BIGINT) END,
                    0) AS value_cad
    FROM legacy_rows"""


def latest_per_key(*sources: str) -> str:
    """Build SQL that unions and deduplicates the sources, keeping the latest row per merge key."""
    return f"""
        SELECT {FACT_COLUMNS} FROM ({" UNION ALL ".join(sources)})
        QUALIFY row_number() OVER (
            PARTITION BY {MERGE_KEY} ORDER BY batch_name DESC NULLS LAST, row_no DESC) = 1"""


MERGED_STORE = latest_per_key(STORED_ROWS, STAGED_ROWS)
