"""Check the secret scanner against a Python regex reference. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pytest

from dustjacket.llm import queries
from dustjacket.llm.credentials import find_credentials
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.brute_force import find_base_secrets
from tests.llm.made_up import EDGE_CASE_TEXTS, documents

FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 2
FAKE_SECRET_KEY = "MadeUp/0" * 5
FRAGMENTS = [
    *(
        "Password",
        "passwd",
        "SECRET",
        "toKen",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "apikey",
    ),
    *(
        "=",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "\n\n",
        "\N{OPEN BOOK}",
        "é",
        "user",
        "AKIA",
    ),
    *("short", "12345678", "ABCDEFGHIJK", "0123456789abcdef", "0123456789abcde"),
]

# Maps each input text to the weak matches that should be reported as linked spans.
LINKS = {
    "user = ann": [],
    "see https://db.example/path": [],
    "pwd=abc pin=1234": [],
    "user=ann host=db.example": [],
    "user=ann\npassword=abc": ["user=ann", "password=abc"],
    "user=ann\n\npassword=abc": [],
    "user=ann\r\n \r\npassword=abc": [],
    "[a]\nuser=ann\n[b]\npwd=abc\nhost=db.example": ["pwd=abc", "host=db.example"],
    "login: ann token=12345678 10.0.0.1:5432": ["login: ann", "10.0.0.1:5432"],
    "db://ann:abc@db.example": ["db://ann:abc@db.example", "ann", "abc"],
    FAKE_SECRET_KEY: [],
    f"\N{OPEN BOOK} {FAKE_ACCESS_KEY},{FAKE_SECRET_KEY}": [FAKE_SECRET_KEY],
    f"user=ann{' ' * 200}pwd=abc": ["user=ann", "pwd=abc"],
    f"user=ann{' ' * 201}pwd=abc": [],
    f"pwd={'x' * 900} user=ann": [f"pwd={'x' * 900}", "user=ann"],
}


def collect_spans_by_id(spark, rows) -> list[tuple]:
    findings = find_credentials(documents(spark, rows))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(findings)
    )
    return collect_rows(findings)


def test_base_spans_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=120)) for _ in range(300)),
    ]
    texts += [
        "token=secret: 12345678",
        f"é user=ann token=12345678 {FAKE_ACCESS_KEY}\n" * 20_000,
    ]
    rows = [*enumerate(texts), (None, texts[20]), (20, texts[20]), (20, texts[21])]
    actual = [
        (doc_id, [(s["kind"], s["start"], s["end"]) for s in spans if not s["linked"]])
        for doc_id, spans in collect_spans_by_id(spark, rows)
    ]
    assert_same_rows(
        actual, [(doc_id, find_base_secrets(text)) for doc_id, text in rows]
    )


@pytest.fixture(scope="module")
def linked(spark):
    texts = list(LINKS)
    return {
        texts[i]: [
            texts[i][span["start"] : span["end"]] for span in spans if span["linked"]
        ]
        for i, spans in collect_spans_by_id(spark, list(enumerate(texts)))
    }


@pytest.mark.parametrize("text", LINKS, ids=range(len(LINKS)))
def test_weak_matches_require_nearby_complementary_match(linked, text):
    assert linked[text] == LINKS[text]


def test_handles_empty_input(spark):
    assert collect_spans_by_id(spark, []) == []


def test_credential_findings_query_matches_reference(spark, sample_tables, sample):
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text"):
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_base_secrets(text)
        )
        counts = map(serialized.count, ("assign", "access", "hex"))
        expected.append((doc_id, *counts, sha256(serialized.encode()).hexdigest()))
    assert_same_rows(
        queries.credential_findings(spark, sample_tables).drop("spans"), expected
    )
