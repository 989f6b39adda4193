"""Parse JSON payloads into edition columns and filter editions by selection criteria."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
)

from dustjacket.functions.columns import evaluate_once
from dustjacket.functions.isbn import (
    COVER_URL,
    combine_isbns,
    cover_url,
    remove_blank_isbns,
)
from dustjacket.functions.json_text import json_list, extract_json_fields
from dustjacket.functions.text import (
    first_year,
    has_language,
    contains_term,
    whole_number,
)

EDITION_FIELDS = (
    "title",
    "isbn_10",
    "isbn_13",
    "publish_date",
    "edition_key",
    "subjects",
    "description",
    "genres",
    "number_of_pages",
    "languages",
)
ISBN_FIELDS = ("isbn_13", "isbn_10")
CRITERIA_FIELDS = ("languages", "subjects", "number_of_pages", "publish_date")
ENGLISH = "eng"


@dataclass(frozen=True)
class Criteria:
    """Filter criteria for editions. The defaults select recent English fiction for adults.

    Terms are matched as case-insensitive substrings of the subjects: ``fiction`` matches
    ``Nonfiction``, and ``children`` matches ``Grandchildren``. A missing value fails its predicate.
    """

    language: str = ENGLISH
    excluded_terms: tuple[str, ...] = ("juvenile", "children")
    required_terms: tuple[str, ...] = ("fiction",)
    min_pages: int = 100
    min_year: int = 2010

    def tests(self) -> dict[str, Column]:
        """Return the named filter predicates, in order, for the output of ``parse_editions``."""
        language_key = (
            "english" if self.language == ENGLISH else f"language_{self.language}"
        )
        return {
            language_key: has_language("languages", self.language),
            **{
                f"not_{term}": ~contains_term("subjects", term)
                for term in self.excluded_terms
            },
            **{term: contains_term("subjects", term) for term in self.required_terms},
            "min_pages": col("number_of_pages") >= self.min_pages,
            "min_year": col("year") >= self.min_year,
        }

    def passes(self) -> Column:
        """Return whether a row satisfies every predicate; null counts as a failure."""
        return reduce(and_, self.tests().values())


RECENT_FICTION = Criteria()


def with_fields(records: DataFrame, *fields: str) -> DataFrame:
    """Add JSON payload fields as string columns, parsing ``json_column`` only once.

    ``edition_key`` maps to the payload's ``key``. ``well_formed`` indicates whether the payload is
    a JSON object; if it is not, every field is null.
    """
    json_keys = [
        "key" if name == "edition_key" else name for name in dict.fromkeys(fields)
    ]
    payload = extract_json_fields("json_column", json_keys or ["key"])
    columns = {
        name: col("_payload")[index] for index, name in enumerate(dict.fromkeys(fields))
    }
    return (
        records.withColumn("_payload", evaluate_once(payload))
        .withColumns({**columns, "well_formed": col("_payload").isNotNull()})
        .drop("_payload")
    )


def parse_editions(records: DataFrame, *fields: str) -> DataFrame:
    """Apply ``with_fields``, parse ``number_of_pages`` as an integer and derive ``year``."""
    editions = with_fields(records, *fields)
    if "number_of_pages" in fields:
        editions = editions.withColumn(
            "number_of_pages", whole_number("number_of_pages")
        )
    if "publish_date" in fields:
        editions = editions.withColumn("year", first_year("publish_date"))
    return editions


def filter_by_language(
    records: DataFrame, *fields: str, language: str = ENGLISH
) -> DataFrame:
    """Parse the records and keep those whose languages include ``language``."""
    return parse_editions(records, "languages", *fields).filter(
        has_language("languages", language)
    )


def select_editions(
    records: DataFrame, *fields: str, criteria: Criteria = RECENT_FICTION
) -> DataFrame:
    """Parse the records and keep those that meet ``criteria``."""
    return parse_editions(records, *CRITERIA_FIELDS, *fields).filter(criteria.passes())


def listed_isbns(require_both: bool = False) -> Column:
    """Return all elements of an edition's two ISBN fields, including null and empty ones."""
    return combine_isbns(json_list("isbn_13"), json_list("isbn_10"), require_both)


def edition_isbns(require_both: bool = False) -> Column:
    """Return the non-empty elements of an edition's two ISBN fields, without normalization."""
    return remove_blank_isbns(listed_isbns(require_both))


def has_both_isbn_lists() -> Column:
    """Return whether both ISBN fields are JSON arrays, even if empty."""
    return listed_isbns(require_both=True).isNotNull()


def distinct_subjects() -> Column:
    """Return an edition's distinct non-null subjects, or an empty array if it has no list."""
    return coalesce(array_distinct(array_compact(json_list("subjects"))), array())


def explode_isbns(
    editions: DataFrame, require_both: bool = False, template: str = COVER_URL
) -> DataFrame:
    """Return one row per edition and ISBN, adding ``isbn_single`` and the cover's ``image_url``."""
    exploded_df = editions.withColumn(
        "isbn_single", explode(edition_isbns(require_both))
    )
    return exploded_df.withColumn("image_url", cover_url("isbn_single", template))
