"""Parse numbers, dates and words from free text. Invalid input yields null, even in ANSI mode."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from dustjacket.functions.columns import ColumnOrName, as_column

LANGUAGE_PREFIX = "/languages/"


def first_year(text: ColumnOrName) -> Column:
    """Extract the first four consecutive ASCII digits as a year, with no range check.

    For example, ``1999, c2012`` yields 1999.
    """
    return regexp_extract(text, "[0-9]{4}", 0).try_cast("int")


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, allowing surrounding spaces and a sign and truncating decimals."""
    return regexp_extract(text, r"\A *([+-]?[0-9]+)(?:\.[0-9]*)? *\z", 1).try_cast(
        "int"
    )


def revision_number(text: ColumnOrName) -> Column:
    """Parse a revision number consisting solely of one to nine ASCII digits."""
    return regexp_extract(text, r"\A[0-9]{1,9}\z", 0).try_cast("int")


def calendar_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, alone or followed by ``T``, without time zone conversion."""
    pattern = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:T|\z)"
    return regexp_extract(text, pattern, 1).try_cast("date")


def has_language(languages: ColumnOrName, code: str) -> Column:
    """Check whether a raw ``languages`` field contains the language code (case-sensitive)."""
    return as_column(languages).contains(LANGUAGE_PREFIX + code)


def language_codes(languages: ColumnOrName) -> Column:
    """Extract the distinct language codes from a raw ``languages`` field."""
    pattern = lit(f"(?<={LANGUAGE_PREFIX})[A-Za-z]+")
    return array_distinct(regexp_extract_all(languages, pattern, 0))


def contains_term(text: ColumnOrName, term: str, whole_word: bool = False) -> Column:
    """Check whether the text contains the term (case-insensitive); null for null text.

    With ``whole_word``, the match must not be directly preceded or followed by an ASCII letter.
    """
    pattern = f"(?{'i' if term.isascii() else 'iu'}:{re.escape(term)})"
    if whole_word:
        pattern = f"(?<![A-Za-z]){pattern}(?![A-Za-z])"
    return as_column(text).rlike(pattern)


def words(text: ColumnOrName) -> Column:
    """Split text into ASCII alphanumeric tokens, preserving case; null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit("[A-Za-z0-9]+"), 0)
