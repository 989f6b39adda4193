"""Parse schemaless JSON entirely in the JVM.

Field values are returned as strings: JSON strings are decoded, other values become compact JSON,
and JSON nulls and missing fields become null. Numbers keep their original formatting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    get_json_object,
    left,
    lit,
    map_keys,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from dustjacket.functions.columns import ColumnOrName, as_column, let

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TEXT_MAP = MapType(StringType(), StringType())
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


# Spark reformats -0 and numbers with a fraction or exponent. To preserve them, parse them as
# strings prefixed with this sentinel of Unicode noncharacters, which should not occur in real text.
_NUMBER_MARK = "﷐﷑"
_VALUE_END = r"\s*+[,\]}]"
_LOSSY_NUMBER_PREFILTER = rf"[0-9](?:[.eE][-+0-9eE]++|(?<=-0)){_VALUE_END}"
_LOSSY_NUMBER = (
    r"(?:-?+(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+|-0)"
    rf"(?={_VALUE_END})"
)
_OTHER_TOKENS = (
    rf'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LOSSY_NUMBER})[-0-9][-+.eE0-9]*+)*+'
)


def extract_json_fields(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as an array; null unless the text is a valid object."""
    parsed = _parse_strict(
        text, StructType([StructField(name, StringType()) for name in names])
    )
    values = let(
        parsed,
        lambda record: when(
            record.isNotNull(), array(*(record[name] for name in names))
        ),
    )
    return transform(values, _unmark_numbers)


def json_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of its top-level fields; null for any other input."""
    return transform_values(
        _parse_strict(text, _TEXT_MAP), lambda _, value: _unmark_numbers(value)
    )


def json_list(text: ColumnOrName) -> Column:
    """Parse a JSON array, preserving nulls and duplicates; null for any other input."""
    return transform(_parse_strict(text, ArrayType(StringType())), _unmark_numbers)


def plain_description(text: ColumnOrName) -> Column:
    """Extract the ``value`` field from a JSON object description, falling back to the raw text."""
    text = as_column(text)
    return coalesce(
        when(text.contains("{"), extract_json_fields(text, ["value"])[0]), text
    )


def member_shapes(text: ColumnOrName) -> Column:
    """Return each distinct top-level key and its JSON type as a ``(member, shape)`` struct.

    The result is null unless the text is a valid JSON object.
    """
    # The string "17" and the number 17 are indistinguishable once parsed as strings. Prefix every
    # string literal with "s" before parsing so a value's first character identifies its type.
    tagged_json = regexp_replace(text, _STRING_LITERAL, '"s$1"')
    return let(
        _parse_strict(tagged_json, _TEXT_MAP),
        lambda fields: transform(
            array_distinct(map_keys(fields)),
            lambda name: struct(
                substr(name, lit(2)).alias("member"),
                let(left(fields[name], lit(1)), _infer_json_type).alias("shape"),
            ),
        ),
    )


def _infer_json_type(first_character: Column) -> Column:
    return (
        when(first_character.isNull(), "null")
        .when(first_character == "s", "string")
        .when(first_character == "[", "array")
        .when(first_character == "{", "object")
        .when(first_character.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_strict(text: ColumnOrName, value_type: DataType) -> Column:
    """Parse like ``from_json``, but return null if the value has trailing content.

    Spark stops parsing after the first complete value. Wrapping the text as the first element of
    a two-element array forces the parser to consume all of it.
    """
    wrapped = let(concat(lit("["), text, lit(",null]")), _mark_numbers)
    return let(
        from_json(wrapped, ArrayType(value_type), _STRICT),
        lambda pair: when((size(pair) == 2) & get(pair, 1).isNull(), get(pair, 0)),
    )


def _mark_numbers(text: Column) -> Column:
    marked = regexp_replace(
        text, rf"\G({_OTHER_TOKENS})({_LOSSY_NUMBER})", f'$1"{_NUMBER_MARK}$2"'
    )
    return when(text.rlike(_LOSSY_NUMBER_PREFILTER), marked).otherwise(text)


def _unmark_numbers(value: Column) -> Column:
    """Restore sentinel-prefixed numbers, top-level or nested, to their original literals."""
    unescaped = _unescape_surrogates(value)
    unmarked = regexp_replace(
        unescaped, f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*+)"', "$1"
    )
    return when(value.contains(_NUMBER_MARK), unmarked).otherwise(unescaped)


def _unescape_surrogates(value: Column) -> Column:
    """Decode surrogate pairs (e.g. emoji) that Spark escapes as ``\\uD83D\\uDCD6`` in nested JSON.

    Re-escape everything except the surrogate escapes, then decode the result as a JSON string.
    """
    escaped = regexp_replace(
        replace(value, lit("\\" * 2), lit("\\u005c" * 2)),
        r'"|\\(?!u(?:D[89A-F]|005c))',
        r"\\$0",
    )
    decoded = get_json_object(format_string('"%s"', escaped), "$")
    needs_decoding = value.contains(r"\uD") & value.rlike(r"^[\[{]")
    return coalesce(when(needs_decoding, decoded), value)
