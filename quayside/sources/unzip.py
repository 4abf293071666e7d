"""Decompress a ZIP archive and split it into blocks of records, which Spark cannot do natively."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import batched, chain
from typing import BinaryIO, TextIO

import pyarrow as pa

from quayside.schemas import COUNTRY_TOKEN, IMPORTS, Feed
from quayside.sources.delimited import BLOCK_CHARS, parse_record, iter_record_blocks
from quayside.sources.headers import (
    CSV_FIELDS,
    match_header,
    find_control_positions,
    find_detail_positions,
)

ACCEPTED = "accepted"
UNREADABLE = "unreadable"
NO_DETAIL = "no_detail"
BAD_HEADER = "bad_header"
UNKNOWN_FEED = "unknown_feed"

# An archive yields lines from up to three members and one validation result. `ROW_COUNT` only counts detail rows.
VERDICT = "verdict"
DETAIL = "detail"
CONTROL = "control"
COUNTRY = "country"
ROW_COUNT = "row_count"

# Exceptions raised for corrupt, encrypted or incorrectly encoded content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
CHUNK_LINES = 20_000


def read_archive(
    file: BinaryIO, feed: Feed | None, kinds: Collection[str]
) -> Iterator[dict]:
    """Yield raw lines of the requested kinds in bounded chunks, followed by the archive's validation result.

    Each member that the feed uses is decompressed once, even if not requested. Corruption may only be detected
    at the end of a member, so lines are valid only if the final result accepts the archive.
    """
    result = {
        "status": UNKNOWN_FEED if feed is None else UNREADABLE,
        "has_control": False,
        "has_lookup": False,
    }
    if feed is not None:
        with suppress(*CORRUPT_ARCHIVE_ERRORS):
            result = yield from _read_members(zipfile.ZipFile(file), feed, kinds)
    yield {"kind": VERDICT, "verdict": result}


def _read_members(
    archive: zipfile.ZipFile, feed: Feed, kinds: Collection[str]
) -> Iterator[dict]:
    """Yield chunks of lines and return the validation result."""
    detail = _find_member(archive, feed.detail_token, ".csv")
    control = feed.control_token and _find_member(archive, feed.control_token, ".csv")
    lookup = _find_member(archive, COUNTRY_TOKEN, "")
    result = {
        "status": NO_DETAIL,
        "has_control": control is not None,
        "has_lookup": lookup is not None,
    }
    if detail is None:
        return result

    with _open_validated_member(archive, detail, "strict") as stream:
        header, blocks = _read_header_and_blocks(stream)
        header_mapping = [
            (name, match_header(name, feed)) for name in dict.fromkeys(header)
        ]
        result |= {
            "status": BAD_HEADER,
            "detail_member": detail.filename,
            "headers": header_mapping,
        }
        if not (positions := find_detail_positions(header, feed)):
            return result
        if DETAIL in kinds:
            result["detail_rows"] = yield from _iter_chunks(DETAIL, blocks, positions)
        elif ROW_COUNT in kinds:
            result["detail_rows"] = sum(map(len, blocks))
    if control is not None:
        with _open_validated_member(archive, control, "replace") as stream:
            header, blocks = _read_header_and_blocks(stream)
            if CONTROL in kinds and (positions := find_control_positions(header)):
                yield from _iter_chunks(CONTROL, blocks, positions)
    if lookup is not None and feed == IMPORTS:
        with _open_validated_member(archive, lookup, "replace") as stream:
            if COUNTRY in kinds:
                lines = (line for raw_line in stream for line in raw_line.splitlines())
                yield from _iter_chunks(
                    COUNTRY, map(pa.array, batched(lines, CHUNK_LINES)), {}
                )
    return result | {"status": ACCEPTED}


def _find_member(
    archive: zipfile.ZipFile, token: str, suffix: str
) -> zipfile.ZipInfo | None:
    members = (member for member in archive.infolist() if token in member.filename)
    return next(
        (member for member in members if member.filename.endswith(suffix)), None
    )


@contextmanager
def _open_validated_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, errors: str
) -> Iterator[TextIO]:
    """Open a member as text. On exit, drain any unread content to validate its encoding and checksum."""
    with io.TextIOWrapper(
        archive.open(member), encoding="utf-8-sig", errors=errors, newline="\n"
    ) as stream:
        yield stream
        while stream.read(BLOCK_CHARS):
            pass


def _read_header_and_blocks(stream: TextIO) -> tuple[list[str], Iterator[pa.Array]]:
    """Return the fields of the first non-blank record and an iterator over the remaining record blocks."""
    blocks = iter_record_blocks(stream)
    first_block = next(blocks, pa.array([""]))
    return parse_record(first_block[0].as_py()), filter(
        len, chain([first_block[1:]], blocks)
    )


def _iter_chunks(
    kind: str, blocks: Iterable[pa.Array], positions: dict[str, int]
) -> Iterator[dict]:
    """Yield each block with the field positions and line offset a downstream task needs. Return the line count."""
    line_count = 0
    field_positions = [positions.get(name) for name in CSV_FIELDS]
    for block in blocks:
        yield {
            "kind": kind,
            "lines_before": line_count,
            "positions": field_positions,
            "lines": block,
        }
        line_count += len(block)
    return line_count
