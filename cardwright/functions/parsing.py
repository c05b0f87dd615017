"""Strict string parsers. Each returns null unless the input matches its format exactly.

Spark's casts alone are too lenient: they trim whitespace, round extra decimal places and accept partial dates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years from 70 to 99 map to 19xx, all others to 20xx.
FIRST_YEAR_OF_1900S = 70
# Format names that a table uses to record how its date strings are formatted.
ISO_FORMAT, CARD_FORMAT = "yyyy-MM-dd", "M/d/yy"

_MONTH_DAY_YEAR = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = r"-?[0-9]+"

# Expected pattern for each column type in import files and feeds.
_FORMATS = {
    "tinyint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(\.[0-9]+)?",
    "decimal(10,2)": rf"{_INTEGER}(\.[0-9]{{1,2}})?",
    "date": _ISO_DATE,
    "timestamp_ntz": rf"{_ISO_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}",
}
_EXPORT_SUFFIX_PATTERNS = {
    "double": rf"([eE]{_INTEGER})?",
    "timestamp_ntz": r"(\.[0-9]{1,6})?",
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, type_name: str, exported: bool = False) -> Column:
    """Parse a string as the given type, returning null if it is malformed, invalid or out of range.

    With ``exported``, also accept the exponents and fractional seconds that Spark's writers emit.
    """
    if type_name == "string":
        return text
    suffix_pattern = _EXPORT_SUFFIX_PATTERNS.get(type_name, "") if exported else ""
    value = F.when(
        matches(text, _FORMATS[type_name] + suffix_pattern), text.try_cast(type_name)
    )
    return (
        F.when(F.abs(value) < float("inf"), value) if type_name == "double" else value
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return parse_as(text, "date")


def parse_expiry(text: Column) -> Column:
    """Parse an ``M/d/yy`` string, with or without leading zeros, as a date."""
    month, day, year = (
        F.split_part(text, F.lit("/"), F.lit(index)) for index in (1, 2, 3)
    )
    century = F.when(year.try_cast("int") >= FIRST_YEAR_OF_1900S, "19").otherwise("20")
    iso_text = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(matches(text, _MONTH_DAY_YEAR), iso_text.try_cast("date"))


def parse_date(text: Column, formats: Iterable[str]) -> Column:
    """Parse a date string in any of the given formats."""
    parsers = {ISO_FORMAT: parse_iso_date, CARD_FORMAT: parse_expiry}
    return F.coalesce(*(parsers[name](text) for name in sorted(set(formats))))


def parse_user_number(text: Column) -> Column:
    """Parse a cardholder ID of 1 to 18 digits into the numeric ID used by payments."""
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def parse_cvv(text: Column) -> Column:
    """Parse a CVV of 1 to 9 digits as an integer. Leading zeros are lost."""
    return F.when(matches(text, "[0-9]{1,9}"), text.try_cast("int"))
