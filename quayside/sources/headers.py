"""Match columns by keyword, since the publisher's headers vary in language, case and order."""

from __future__ import annotations

from collections.abc import Sequence

from quayside.schemas import Feed

# Keywords in the publisher's bilingual headers, in order of precedence.
HEADER_KEYWORDS = {
    "ym": ("year", "mois"),
    "hs_raw": ("hs{digits}",),
    "country_code": ("country", "pays"),
    "province": ("province",),
    "state": ("tat",),
    "value_cad": ("value", "valeur"),
}
CSV_FIELDS = ("ym", "hs_raw", "country_code", "province", "value_cad")
REQUIRED_FIELDS = frozenset(CSV_FIELDS) - {"province"}


def match_header(header: str, feed: Feed) -> str | None:
    """Return the canonical column name for a detail header, or None if there is no match."""
    normalized = header.lower()
    for column, keywords in HEADER_KEYWORDS.items():
        if any(
            keyword.format(digits=feed.digits) in normalized for keyword in keywords
        ):
            return column
        if column == "hs_raw" and normalized.startswith("hs"):
            return column
    return None


def find_detail_positions(header: Sequence[str], feed: Feed) -> dict[str, int] | None:
    """Map each detail field to its first matching column index. Return None if a required field is missing."""
    columns = [match_header(name, feed) for name in header]
    positions = {name: columns.index(name) for name in CSV_FIELDS if name in columns}
    return positions if REQUIRED_FIELDS <= positions.keys() else None


def find_control_positions(header: Sequence[str]) -> dict[str, int] | None:
    """Return the indexes of a control file's period and value columns, or None if either is missing."""
    positions: dict[str, int] = {}
    for position, name in enumerate(header):
        for column in ("ym", "value_cad"):
            if any(keyword in name.lower() for keyword in HEADER_KEYWORDS[column]):
                positions.setdefault(column, position)
    return positions if len(positions) == 2 else None
