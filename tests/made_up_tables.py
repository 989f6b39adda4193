"""Small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from dustjacket.sources.tables import SCHEMAS
from tests.picture_files import GREY, PALETTE, RGBA, bmp, png

WORDS = "sea salt road star ship night garden dragon 007 the of fiction mystery poetry".split()
TEXTS = [
    None,
    "",
    " ",
    "  The Sea\t",
    'a "salt", road\\',
    "night\r\nship\nstar\r",
    "\\N",
    "null",
    "#007",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "dragon \N{OPEN BOOK}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "x" * 500,
    "\N{OPEN BOOK}" * 500,
    "x" * 501,
]
SUBJECTS = [
    *["Fiction"] * 8,
    *["Mystery", "MYSTERY", "mystery.", "Poetry", "Sea"] * 2,
    *["Nonfiction", "Non-fiction", "Grandchildren", "Juvenile FICTION"],
    *["", None, "Sea \N{OPEN BOOK}"],
]
PLACEHOLDER_ISBN = "0000000000"
ISBNS = [
    *(f"97800000{i:05d}" for i in range(150)),
    *[
        "0-306-40615-2",
        "080442957X",
        "080442957x",
        "978 0 306 40615 7",
        "12345",
        " ",
        "",
        None,
    ],
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "17",
    "null",
    '[{"key": "a"}]',
    "{'key': 'a'}",
    '{"key": "a"} x',
]
ENGLISH = [{"key": "/languages/eng"}]
EDGE_CASE_LANGUAGES = [
    [],
    "/languages/eng",
    [{"key": "/languages/fre"}, *ENGLISH * 2],
    ["/languages/ENG"],
]
EDGE_CASE_PUBLISH_DATES = ["2010", "2009", "1999, c2012", "12345", "n.d.", 2021, "٢٠١٥"]
EDGE_CASE_PAGE_COUNTS = [99, 100, 100.5, " +450 ", "xii, 300", "1e2", 10**11, -5]
EDGE_CASE_REVISIONS = [None, "", "002", "1.0", " 1", "1\n", "-1", "1234567890"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "2020-02-29",
    "2021-02-29",
    "0000-01-01",
    "2021-3-4",
    "2021-03-04 05:06",
    "1500-01-01T",
]
EDGE_CASE_NUMBERS = ["+1.5E-3", " 1", "1e39", "1f", "0x1", "[1"]
MALFORMED_DUMP_ROWS = [
    ("record_type", "record_key", "revision", "last_modified", "json_column"),
    (None,) * 5,
    ("",) * 5,
    (" ", None, None, None, "\t"),
    ("#", "a\0\x1bt", "1", "", "{}"),
]
GROWING_TABLES = (
    "edition_dump",
    "edition_changes",
    "cover_responses",
    "cover_vectors",
    "embedding_export",
    "search_requests",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def write_skewed_tables(output_dir: Path, seed: int = 1) -> str:
    """Write tables with a hot key, ISBN, URL, title, vector and request, each in ~1/3 of rows."""
    return write_tables(output_dir, _RowGenerator(seed).tables())


def write_empty_tables(output_dir: Path) -> str:
    """Write populated model and query tables, and empty catalog, cover and request tables."""
    return write_tables(
        output_dir, {**_RowGenerator(1).tables(), **dict.fromkeys(GROWING_TABLES, [])}
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        fields = (entry.split() for entry in SCHEMAS[name].split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def url_of(isbn: str | None) -> str | None:
    return f"https://covers.example/b/isbn/{isbn}.jpg" if isbn else None


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.numbers = np.random.default_rng(seed)
        self.words = {
            word: self.numbers.normal(0, 0.4, 512).astype(np.float32) for word in WORDS
        }
        self.good_vectors = [self.topical_vector() for _ in range(70)]
        self.bodies = self.make_bodies()

    def tables(self) -> dict[str, list[tuple]]:
        sentences = [*TEXTS, *(self.sentence() for _ in range(8))]
        grid = product(range(4), range(4), ("red", "green", "blue"))
        return {
            "edition_dump": self.repeated([self.dump_line() for _ in range(400)])
            + MALFORMED_DUMP_ROWS,
            "edition_changes": self.repeated([self.change(i) for i in range(150)]),
            "cover_responses": self.repeated([self.response(i) for i in range(350)]),
            "cover_vectors": [
                self.cover(i) for i in self.random.sample(range(-9, 999), 260)
            ],
            "embedding_export": [self.exported(i) for i in range(90)],
            "search_requests": self.repeated(
                [self.request(i, sentences) for i in range(70)]
            ),
            "query_sentences": list(enumerate(sentences)),
            "query_images": [
                (f"picture-{i}", body) for i, body in enumerate(self.bodies)
            ],
            "query_vectors": list(
                enumerate([*self.odd_vectors(), *self.good_vectors[:9]])
            ),
            "text_weights": [
                (word, weights.tolist()) for word, weights in self.words.items()
            ],
            "image_weights": [
                (str(cell), *cell, self.topical_vector()) for cell in grid
            ],
        }

    def hot(self, hot_value, alternatives):
        return hot_value if self.random.random() < 1 / 3 else self.pick(alternatives)

    def mostly(self, default, alternatives):
        return default if self.random.random() < 0.8 else self.pick(alternatives)

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def key(self) -> str | None:
        return self.hot("/books/B1", [None, "", *(f"/books/B{i}" for i in range(160))])

    def isbn(self) -> str | None:
        return self.hot(PLACEHOLDER_ISBN, ISBNS)

    def title(self) -> str | None:
        return self.hot("The Salt Road", [*TEXTS, *WORDS])

    def time(self) -> datetime:
        return datetime(2024, 6, 1, 20) + timedelta(
            minutes=30 * self.random.randrange(16)
        )

    def sentence(self) -> str:
        length = self.pick([1, 3, 5, 300])
        return " ".join(self.random.choices([*WORDS, "SEA", "unknown"], k=length))

    def description(self):
        text = self.sentence()
        return self.pick(
            [
                text,
                {"value": text},
                {"value": None},
                {"value": [text]},
                self.pick(TEXTS),
            ]
        )

    def topical_vector(self) -> list[float]:
        vector = self.words[self.pick(WORDS)] + self.numbers.normal(0, 0.2, 512)
        return vector.astype(np.float32).tolist()

    def odd_vectors(self) -> list:
        base_vector = self.good_vectors[0]
        tail = self.good_vectors[0][1:]
        non_finite = [[x, *tail] for x in (None, math.nan, math.inf, -math.inf)]
        valid = [
            [0.0] * 512,
            [-0.0] * 512,
            [2 * x for x in base_vector],
            [base_vector[0] + 0.01, *tail],
        ]
        return [None, [], tail, [*base_vector, 1.0], *non_finite, *valid]

    def vector(self):
        return self.hot(self.good_vectors[0], [*self.good_vectors, *self.odd_vectors()])

    def payload(self, key: str | None) -> str | None:
        fields = {
            "key": self.mostly(key, [key, self.key()]),
            "title": self.title(),
            "publish_date": self.mostly("May 2015", EDGE_CASE_PUBLISH_DATES),
            "number_of_pages": self.mostly(320, EDGE_CASE_PAGE_COUNTS),
            "languages": self.mostly(ENGLISH, EDGE_CASE_LANGUAGES),
            "subjects": self.mostly(
                self.random.choices(SUBJECTS, k=self.pick([2, 3, 5])),
                [[], "Fiction; Sea", SUBJECTS, '["Fiction"]'],
            ),
            "isbn_13": self.mostly(
                [self.pick(ISBNS)],
                [[], "9780000000001", [self.isbn(), self.isbn()], [9780000000002]],
            ),
            "isbn_10": self.mostly([self.isbn()], [None, []]),
            "description": self.description(),
            "genres": self.pick([None, ["Novel", None, {"a": [1, True]}], False]),
            "location": self.pick([None, key, self.key(), self.key()]),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }
        text = json.dumps(
            sampled_fields,
            ensure_ascii=self.pick([True, False]),
            indent=self.mostly(None, [1, "\t"]),
        )
        return self.mostly(
            text, [text[:-9], *[text.replace("/", "\\/")] * 12, *MALFORMED_PAYLOADS]
        )

    def record_type(self) -> str | None:
        return self.mostly(
            "/type/edition", [None, "/type/delete", *["/type/redirect"] * 5]
        )

    def dump_line(self) -> tuple:
        key = self.key()
        revision = self.mostly(self.pick("123"), EDGE_CASE_REVISIONS)
        record_type = self.record_type()
        last_modified = self.mostly("2021-03-04T23:59:59", EDGE_CASE_TIMESTAMPS)
        return record_type, key, revision, last_modified, self.payload(key)

    def change(self, change_id: int) -> tuple:
        key = self.key()
        revision = self.pick([None, 1, 2, 3, 3, 4])
        return (
            change_id,
            self.time(),
            self.record_type(),
            key,
            revision,
            None,
            self.payload(key),
        )

    def make_bodies(self) -> list[bytes | None]:
        def random_pixels(*shape):
            return self.numbers.integers(0, 256, shape)

        shared_pixels = random_pixels(9, 7, 3)
        return [
            png(shared_pixels, filters=(0, 1, 2, 3, 4)),
            bmp(shared_pixels),
            *(
                png(random_pixels(6 + filter_type, 5, 3), filters=(filter_type,))
                for filter_type in range(5)
            ),
            png(random_pixels(5, 1, 3)),
            png(random_pixels(1, 2, 1), GREY),
            png(random_pixels(3, 3, 4), RGBA),
            png(random_pixels(8, 6, 1), PALETTE, palette=random_pixels(256, 3)),
            png(random_pixels(1, 1, 3)),
            png(shared_pixels)[:-30],
            bmp(shared_pixels)[:-30],
            b"<html><body>Not found</body></html>",
            b"",
            None,
        ]

    def response(self, response_id: int) -> tuple:
        url = url_of(self.isbn()) or "elsewhere"
        status = self.pick([200, 200, 200, 404, 429, 500, 503, None])
        return (
            response_id,
            url,
            self.time(),
            status,
            "image/jpeg",
            self.pick(self.bodies),
        )

    def stored_description(self) -> str | None:
        description = self.description()
        return json.dumps(description) if isinstance(description, dict) else description

    def cover(self, cover_id: int) -> tuple:
        isbn = self.isbn()
        key = self.key()
        title = self.title()
        description = self.stored_description()
        return cover_id, key, isbn, title, description, url_of(isbn), self.vector()

    def exported(self, row_id: int) -> tuple:
        vector, isbn = self.vector(), self.isbn()
        vector_text = vector and ",".join(map(str, vector))
        tail = ",0" * 511
        edge_cases = [
            None,
            "",
            *(first + tail for first in EDGE_CASE_NUMBERS),
            f"1{tail}\n",
        ]
        title = self.title()
        key = self.key()
        description = self.stored_description()
        metadata = (title, "2015", key, None, description, "", "320", None)
        return (
            row_id,
            *metadata,
            isbn,
            url_of(isbn),
            self.mostly(vector_text or None, edge_cases),
        )

    def request(self, request_id: int, sentences: list) -> tuple:
        criterion = self.pick([None, "text", "TEXT", "text", "text ", "image", "cover"])
        text = self.hot("salt sea", [*sentences, *(f"picture-{i}" for i in range(20))])
        return (
            request_id,
            self.time(),
            criterion,
            text,
            self.pick([None, -1, 0, 1, 3, 15, 2**31 - 1]),
        )
