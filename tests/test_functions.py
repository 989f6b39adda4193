"""Test column expressions on edge cases. All values are synthetic."""

import json
import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from dustjacket.functions import isbn, json_text, text, vectors
from dustjacket.functions.batched import batched_cosine, batched_squared_distance_from
from dustjacket.functions.columns import fingerprint

EDGE_CASE_TEXT = st.text(
    'ab /"\\\n\tué\N{OPEN BOOK}\N{TAG LATIN SMALL LETTER G}', max_size=6
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.just(2.5) | EDGE_CASE_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, inner, max_size=3),
    max_leaves=6,
)
INVALID_JSON_OBJECTS = [
    *(None, "", " ", "17", "null", '"a"', '[{"a": 1}]'),
    *(
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        '{"a": 1,}',
    ),
    *(
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "x\ty"}',
        '{"a": 1, "b": "\\q"}',
    ),
]


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(expression("value")).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def serialize_json_member(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(JSON_VALUES, min_size=20, max_size=40),
    st.booleans(),
    st.sampled_from([None, 2]),
)
def test_json_extraction_is_consistent_across_formatting(
    spark, values, ascii_only, indent
):
    def serialize(value):
        return json.dumps(value, ensure_ascii=ascii_only, indent=indent).replace(
            "/", "\\/"
        )

    def run_parsers(column):
        fields = json_text.extract_json_fields(column, ["a", "list"])
        element = json_text.json_list(fields[1])[0]
        return array(fields[0], json_text.json_map(column)["a"], element)

    documents = [serialize({"a": value, "list": [value]}) for value in values]
    assert evaluate(spark, run_parsers, documents) == [
        [serialize_json_member(v)] * 3 for v in values
    ]


def test_literal_escape_sequence_is_not_decoded_twice(spark):
    value = ["\\" + "uD83D", "\N{OPEN BOOK}\\"]
    cases = {json.dumps({"a": value}): serialize_json_member(value)}
    assert_evaluates_to(
        spark, lambda column: json_text.extract_json_fields(column, ["a"])[0], cases
    )


@pytest.mark.parametrize(
    "parse",
    [
        lambda c: json_text.extract_json_fields(c, ["a"]),
        json_text.json_map,
        json_text.member_shapes,
    ],
)
def test_invalid_json_objects_parse_to_null(spark, parse):
    assert_evaluates_to(spark, parse, dict.fromkeys(INVALID_JSON_OBJECTS))


def test_json_list(spark):
    invalid = dict.fromkeys([None, "", "a", '"a"', "{}", '["a"', '["a"] x'])
    assert_evaluates_to(
        spark, json_text.json_list, {" [ ] ": [], '["", null]': ["", None], **invalid}
    )


def test_member_shapes(spark):
    document = """{"s": "17", "n": -1e3, "b": false, "a": [],
        "o": {"x": 1, "x": 2}, "": null, "s": "[]"}"""
    (actual,) = evaluate(spark, json_text.member_shapes, [document])
    shapes = {
        "s": "string",
        "n": "number",
        "b": "boolean",
        "a": "array",
        "o": "object",
        "": "null",
    }
    assert [tuple(entry.values()) for entry in actual] == list(shapes.items())


def test_plain_description(spark):
    unchanged = [
        None,
        "",
        "plain",
        '{"value": null}',
        '{"text": "a"}',
        '{"value": "a"} and more',
    ]
    cases = {' {"value": "a"}': "a", '{"value": [1, 2]}': "[1,2]"} | dict(
        zip(unchanged, unchanged)
    )
    assert_evaluates_to(spark, json_text.plain_description, cases)


def test_first_year(spark):
    missing = dict.fromkeys([None, "", "n.d.", "199?", "٢٠١٥"])
    assert_evaluates_to(
        spark,
        text.first_year,
        {"1999, c2012": 1999, "12345": 1234, "0000": 0, **missing},
    )


def test_whole_number(spark):
    valid = {"320.5": 320, " +082 ": 82, "-7": -7, "2147483647": 2**31 - 1}
    invalid = dict.fromkeys(
        [None, "", "xii, 300", "1e2", "2147483648", "1\n", "\t1", ".5", "٣"]
    )
    assert_evaluates_to(spark, text.whole_number, valid | invalid)


def test_revision_number(spark):
    invalid = dict.fromkeys([None, "", "+1", "1.0", " 1", "1\n", "1234567890"])
    assert_evaluates_to(
        spark, text.revision_number, {"007": 7, "999999999": 999999999, **invalid}
    )


def test_calendar_date(spark):
    valid = dict.fromkeys(
        ["2020-02-29", "2020-02-29T", "2020-02-29T23:59-12:00\n"], date(2020, 2, 29)
    )
    invalid = dict.fromkeys(
        [None, "2021-02-29", "0000-01-01", "2020-2-9", "2020-02-29 1", "2020-02-29\n"]
    )
    assert_evaluates_to(spark, text.calendar_date, valid | invalid)


def test_contains_term_is_literal_and_case_insensitive(spark):
    assert_evaluates_to(
        spark,
        lambda c: text.contains_term(c, "c++ é"),
        {"C++ É": True, "cc é": False, None: None},
    )
    cases = {"Non-FICTION": True, "Nonfiction": False, "fictions, fiction2": True}
    assert_evaluates_to(
        spark, lambda c: text.contains_term(c, "fiction", whole_word=True), cases
    )


def test_language_codes(spark):
    cases = {
        "/languages/eng1 /languages/ENG /languages/eng": ["eng", "ENG"],
        "/languages/": [],
    }
    assert_evaluates_to(spark, text.language_codes, cases)


def test_words_extracts_only_ascii_alphanumeric_tokens(spark):
    assert_evaluates_to(
        spark, text.words, {"Café_007 o\N{KELVIN SIGN}": ["Caf", "007", "o"], None: []}
    )


def test_check_isbn(spark):
    cases = {
        "0-306-40615-2": ["valid", "9780306406157"],
        "978 0 306 40615 7": ["valid", "9780306406157"],
        "080442957x": ["valid", "9780804429573"],
        "0306406153": ["bad_check", None],
        "9780306406158": ["bad_check", None],
        "X306406152": ["bad_form", None],
        "0306406152\n": ["bad_form", None],
    }
    results = evaluate(spark, isbn.check_isbn, cases)
    assert [list(result.values()) for result in results] == list(cases.values())


def test_cover_url(spark):
    cases = {"0 1": "file:/0 1.png", "": None, None: None}
    assert_evaluates_to(
        spark, lambda column: isbn.cover_url(column, "file:/{isbn}.png"), cases
    )
    with pytest.raises(ValueError, match="exactly once"):
        isbn.cover_url("isbn", "file:/cover.png")


def test_parse_vector(spark):
    invalid = [
        None,
        "1",
        "[1,2]",
        *(f"1,{x}" for x in ("", "2,3", " 2", "NaN", "1e39", "2f", "2\n")),
    ]
    invalid += ["", "1,0x2"]
    cases = {"-1.5,+2E1": [-1.5, 20.0], ".5,1.": [0.5, 1.0], **dict.fromkeys(invalid)}
    assert_evaluates_to(spark, lambda column: vectors.parse_vector(column, 2), cases)


def test_finite_floats_round_trip_through_text(spark):
    numbers = (
        np.random.default_rng(0).integers(0, 2**32, 4000, np.uint32).view(np.float32)
    )
    vector = numbers[np.isfinite(numbers)].tolist()

    def round_trip(column):
        return vectors.parse_vector(vectors.format_vector(column), len(vector))

    assert evaluate(spark, round_trip, [vector], "array<float>") == [vector]


def test_vector_status_and_validity(spark):
    not_finite = [[1.0, x] for x in (None, math.nan, math.inf, -math.inf)] + [
        [None, None]
    ]
    values = [[1.0, 0.0], [0.0, -0.0], None, [], [1.0], *not_finite]
    statuses = evaluate(
        spark, lambda c: vectors.vector_status(c, 2), values, "array<float>"
    )
    assert statuses == [
        "ok",
        "zero",
        "missing",
        "empty",
        "wrong_length",
        *["not_finite"] * 5,
    ]
    valid = evaluate(
        spark, lambda c: vectors.is_valid_vector(c, 2), values, "array<float>"
    )
    assert valid == [True, True, *[False] * 8]


@pytest.mark.parametrize("cosine", [vectors.cosine, batched_cosine])
def test_cosine(spark, cosine):
    values = [
        *([3 * scale, 4 * scale] for scale in (1.0, 2.0**120, 2.0**-140, 0.0)),
        None,
    ]
    actual = evaluate(
        spark, lambda c: cosine(c, lit([2.0, 0.0])), values, "array<float>"
    )
    assert actual == [0.6, 0.6, 0.6, 0.0, None]


def test_cosine_reads_input_column_when_shadowed_by_alias(spark):
    df = spark.createDataFrame(
        [([1.0, 0.0], [3.0, 4.0])], "a array<float>, b array<float>"
    )
    assert df.select(col("b").alias("a"), vectors.cosine("a", "b")).first()[1] == 0.6


def test_squared_distance(spark):
    for distance in (
        lambda column: vectors.squared_distance(column, lit([1.0, 1.0])),
        lambda column: batched_squared_distance_from(column, np.ones(2)),
    ):
        actual = evaluate(
            spark, distance, [[4.0, 5.0], [1.0, 1.0], None], "array<float>"
        )
        assert actual == [25, 0, None]


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("a", None)], "x string, y string"
    )
    assert df.select(fingerprint("x", "y")).distinct().count() == 3
