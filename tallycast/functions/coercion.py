"""Strict parsing of exported strings into numbers and timestamps. Malformed values become null.

Spark's casts are fast but lenient, so input is validated first. These functions run on every ledger
row, so validation uses single-byte checks, which take a third of the time of a regex.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions.numeric import finite_or_null
from tallycast.functions.text import byte_at

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Date formats found in ledger exports. Slash-separated dates are month-first.
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "yyyy-MM-ddTHH:mm:ss",
)

# Dates outside this year range are sentinel values, such as 9999-12-31.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
_FIELD_PATTERN = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if malformed or out of range."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite double matching ``DECIMAL_PATTERN``; a plain cast also accepts ``nan``, ``1d`` and ``0x1p3``."""
    has_numeric_ends = byte_at(text, 1).between(b"+", b"9") & byte_at(text, -1).between(
        b".", b"9"
    )
    # Failed casts are slow, so also reject thousands separators before casting.
    char_checks = [~text.contains(char) for char in "xX, "]
    return F.when(
        reduce(and_, char_checks, has_numeric_ends),
        finite_or_null(text.try_cast("double")),
    )


def parse_timestamp(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a ``timestamp_ntz`` using the first matching format in ``layouts``; null for invalid dates.

    A format consists of literal text and the fields ``yyyy MM dd`` and, optionally, ``HH mm ss``. The
    session time zone is ignored, so times in a daylight saving gap parse normally.
    """
    for fmt in layouts:
        if not {"yyyy", "MM", "dd"} <= set(_FIELD_PATTERN.findall(fmt)):
            raise ValueError(f"Date layout '{fmt}' must contain yyyy, MM and dd.")
    # Use byte checks only for the first format, which should be the most common. Using them for every
    # format would make the generated method too large for the JVM to compile.
    format_checks = [
        _matches_format_bytes(text, layouts[0]),
        *(_matches_format_regex(text, fallback) for fallback in layouts[1:]),
    ]
    candidates = [
        F.when(is_match & _has_valid_year(text, fmt), _to_iso_format(text, fmt))
        for is_match, fmt in zip(format_checks, layouts)
    ]
    return F.coalesce(*candidates).try_cast("timestamp_ntz")


def _matches_format_regex(text: Column, fmt: str) -> Column:
    return matches(
        text, _FIELD_PATTERN.sub(lambda field: r"\d" * len(field[0]), re.escape(fmt))
    )


def _matches_format_bytes(text: Column, fmt: str) -> Column:
    """Check the length, separators and final digit. The cast itself rejects non-digits elsewhere."""
    template = _FIELD_PATTERN.sub(lambda field: "\0" * len(field[0]), fmt).encode()
    *_, last_field = (
        name.encode() for name in _FIELD_PATTERN.findall(_ISO_FORMAT) if name in fmt
    )
    checks = [
        F.octet_length(text) == len(template),
        *(
            byte_at(text, position) == bytes([byte])
            for position, byte in enumerate(template, start=1)
            if byte
        ),
        byte_at(text, fmt.encode().index(last_field) + len(last_field)).between(
            b"0", b"9"
        ),
    ]
    return reduce(and_, checks)


def _has_valid_year(text: Column, fmt: str) -> Column:
    year_key = text if fmt.startswith("yyyy") else _extract_field(text, fmt, "yyyy")
    return (year_key >= str(FIRST_YEAR)) & (year_key < str(LAST_YEAR + 1))


def _to_iso_format(text: Column, fmt: str) -> Column:
    if _ISO_FORMAT.startswith(fmt.replace("T", " ")):
        return text
    parts = _FIELD_PATTERN.split(_ISO_FORMAT)
    return F.concat(
        *(
            _extract_field(text, fmt, p) if _FIELD_PATTERN.match(p) else F.lit(p)
            for p in parts
            if p
        )
    )


def _extract_field(text: Column, fmt: str, name: str) -> Column:
    return (
        F.substring(text, fmt.index(name) + 1, len(name))
        if name in fmt
        else F.lit("00")
    )
