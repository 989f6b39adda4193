"""Column expressions for ISBN arrays, check digit validation and cover URLs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    least,
    left,
    lit,
    pmod,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from dustjacket.functions.columns import ColumnOrName, as_column, let

COVER_URL = "https://covers.example/b/isbn/{isbn}.jpg"


def combine_isbns(
    isbn_13: ColumnOrName, isbn_10: ColumnOrName, require_both: bool = False
) -> Column:
    """Concatenate the ISBN-13 and ISBN-10 arrays, in that order, without normalizing them.

    A null array is treated as empty, or makes the result null if ``require_both`` is set.
    """
    if require_both:
        return concat(isbn_13, isbn_10)
    return concat(coalesce(isbn_13, array()), coalesce(isbn_10, array()))


def remove_blank_isbns(isbns: ColumnOrName) -> Column:
    """Remove null and empty elements from an ISBN array."""
    return F.filter(isbns, lambda isbn: isbn != "")


def split_template(template: str) -> tuple[str, str]:
    """Split a URL template into the prefix and suffix around ``{isbn}``."""
    parts = template.split("{isbn}")
    if len(parts) != 2:
        raise ValueError(
            f"The URL template must hold {{isbn}} exactly once: {template}"
        )
    return parts[0], parts[1]


def cover_url(isbn: ColumnOrName, template: str = COVER_URL) -> Column:
    """Build the cover image URL for an ISBN; null for a null or empty ISBN."""
    prefix, suffix = split_template(template)
    isbn = as_column(isbn)
    return when(isbn != "", concat(lit(prefix), isbn, lit(suffix)))


def check_isbn(isbn: ColumnOrName) -> Column:
    """Validate an ISBN, ignoring hyphens and spaces, and return a ``(status, canonical)`` struct.

    The status is ``valid``, ``bad_check`` or ``bad_form``. For a valid ISBN-10 or ISBN-13,
    ``canonical`` holds the normalized ISBN-13.
    """
    return let(regexp_replace(isbn, "[- ]", ""), _validate_check_digits)


def _validate_check_digits(digits: Column) -> Column:
    is_isbn_10 = digits.rlike(r"\A[0-9]{9}[0-9Xx]\z")
    is_isbn_13 = digits.rlike(r"\A[0-9]{13}\z")
    base_digits = concat(lit("978"), left(digits, lit(9)))
    isbn_13 = concat(
        base_digits,
        pmod(-_weighted_sum(base_digits, [1, 3] * 6), lit(10)).cast("string"),
    )

    def build_result(status: str, canonical: Column | None = None) -> Column:
        canonical = lit(canonical).cast("string")
        return struct(lit(status).alias("status"), canonical.alias("canonical"))

    isbn_10_checksum_ok = _weighted_sum(digits, range(10, 0, -1)) % 11 == 0
    isbn_13_checksum_ok = _weighted_sum(digits, [1, 3] * 6 + [1]) % 10 == 0
    return (
        when(is_isbn_10 & isbn_10_checksum_ok, build_result("valid", isbn_13))
        .when(is_isbn_13 & isbn_13_checksum_ok, build_result("valid", digits))
        .when(is_isbn_10 | is_isbn_13, build_result("bad_check"))
        .otherwise(build_result("bad_form"))
    )


def _weighted_sum(digits: Column, weights: Iterable[int]) -> Column:
    def apply_weight(weight: Column, index: Column) -> Column:
        # "X" and "x" come after "9" in ASCII, so clamping maps both to 10.
        return weight * least(F.ascii(substr(digits, index + 1)) - ord("0"), lit(10))

    return aggregate(
        transform(lit(list(weights)), apply_weight), lit(0), lambda acc, x: acc + x
    )
