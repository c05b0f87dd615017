"""Case- and accent-insensitive string comparison."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_AND_ACCENT_INSENSITIVE = "UNICODE_CI_AI"
# Match only diacritics, because other combining marks are vowels in many scripts.
_ACCENTS = r"\p{InCombiningDiacriticalMarks}+"


def collated(text: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation for comparing, grouping and sorting. Whitespace is significant."""
    return F.collate(text, CASE_AND_ACCENT_INSENSITIVE)


def folded(text: Column) -> Column:
    """Trim and lowercase a string, and strip both precomposed and combining accents.

    The result is a plain string that can be split up for fuzzy matching. It only approximates
    :func:`collated`, which defines string equality.
    """
    accented, unaccented = _build_accent_mapping()
    return F.regexp_replace(
        F.translate(F.lower(F.trim(text)), accented, unaccented), _ACCENTS, ""
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the lowercase letters that decompose (NFD) into a base letter and marks, and their base letters."""
    base_letters = {}
    for letter in map(chr, range(0x10000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if (
            marks
            and letter.isalpha()
            and letter == letter.lower()
            and all(map(unicodedata.combining, marks))
        ):
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())
