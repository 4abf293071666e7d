"""The data model: flows, feeds, keys and the declared schema of every input table."""

from __future__ import annotations

from typing import NamedTuple

IMPORT = "Import"
EXPORT = "Export"
FLOWS = (IMPORT, EXPORT)


class Feed(NamedTuple):
    """Metadata for one of the customs publisher's three yearly detail feeds."""

    name: str
    table: str
    flow: str
    digits: int
    has_province: bool
    detail_token: str
    control_token: str | None

    @property
    def code_column(self) -> str:
        return f"hs{self.digits}"


# Each feed defines its archive prefix, product code width and the tokens that identify its ZIP members.
IMPORTS = Feed("Imp", "import_lines", IMPORT, 10, True, "ODPFN014_", "ODPFN022")
TOTAL_EXPORTS = Feed("Exp", "export_lines", EXPORT, 8, False, "ODPFN017_", "ODPFN021")
DOMESTIC_EXPORTS = Feed("DomExp", "domestic_lines", EXPORT, 2, True, "ODPFN020_", None)
COUNTRY_TOKEN = "CtyDesc"

FEEDS = (IMPORTS, TOTAL_EXPORTS, DOMESTIC_EXPORTS)
# Domestic exports are a subset of total exports, so they are excluded to avoid double counting.
NATIONAL_FEEDS = (IMPORTS, TOTAL_EXPORTS)

# Common schema that operators expect for detail lines from any feed.
LINE_SCHEMA = "feed string, archive_year int, ym int, hs_raw bigint, country_code string, province string, value_cad bigint"

FACT_KEY = ("date", "trade_type", "hs2", "country_code", "province")
FACT_COLUMNS = (
    "date",
    "trade_type",
    "hs2",
    "country_code",
    "country_name",
    "province",
    "value_cad",
)
FACT_SCHEMA = (
    "date string, trade_type string, hs2 string, country_code string, country_name string, "
    "province string, value_cad bigint"
)

# A batch row is a fact row plus the columns that determine its merge order.
BATCH_ORDER = ("batch_name", "row_no")
BATCH_COLUMNS = (*BATCH_ORDER, *FACT_COLUMNS)
BATCH_SCHEMA = f"batch_name string, row_no bigint, {FACT_SCHEMA}"

TABLE_SCHEMAS = {
    "import_lines": (
        "archive_year int, ym int, hs10 bigint, country_code string, province string, "
        "partner_state string, value_cad bigint"
    ),
    "export_lines": (
        "archive_year int, ym int, hs8 bigint, country_code string, partner_state string, value_cad bigint"
    ),
    "domestic_lines": (
        "archive_year int, ym int, hs2 bigint, country_code string, province string, "
        "partner_state string, value_cad bigint"
    ),
    "control_lines": "archive_year int, trade_type string, ym int, province string, value_cad bigint",
    "trade_archives": "archive_id bigint, file_name string, landed_at timestamp, zip_bytes binary",
    "trade_facts": FACT_SCHEMA,
    "staged_facts": f"batch_name string, row_no bigint, landed_at timestamp, {FACT_SCHEMA}",
    "legacy_rows": (
        "batch_name string, row_no bigint, month string, flow string, partner string, value_cad string, "
        "row_type string"
    ),
    "store_controls": "date string, trade_type string, hs2 string, value_cad bigint",
    "country_lines": "archive_year int, line_no bigint, line string",
    "hs_names": "code string, name string",
    "province_names": "code string, name string",
}

# Metadata key under which a partition column lists the partition values present in its table.
PARTITION_VALUES = "partition_values"
