"""Synthetic documents and a small tokenizer for tests."""

import itertools
import json
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables used to generate words in three synthetic languages.
SYLLABLES = {
    "aa": "th er ing an ou ble st wh".split(),
    "bb": "sch ei ü keit ach pf ß en".split(),
    "cc": "ция ко ре ст да ой ни ло".split(),
}

# Names that collide with the operators' internal columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    *"doc row added new key label count rank band draw priority block tile node token".split(),
    *"row_key source_key origin text_hash matches kind size copies n_words n_tokens".split(),
    *("Score", "a.b", "c`d", "_key", "_salt"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "12 345 !?",
    "Üb er  ÜB\0ER \N{OPEN BOOK}",
    "x" * 70_000,
    "again " * 3000,
]


def generate_text(seed: int, n_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame plus the conflicting columns; omitted trailing fields are null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(partitions)
    return docs.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def write_tokenizer(path, **pre_tokenizer_options) -> str:
    """Write a small byte-level BPE tokenizer whose merges expose incorrect split boundaries."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("Â", "ł"), *itertools.product([*"ĠĊthaenrsig.,!'1", "Âł"], repeat=2)]
    merges += [("Ġt", "h"), ("in", "g"), ("ĠĠ", "Ġ")]
    tokens = dict.fromkeys([*alphabet, *map("".join, merges)])
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens([AddedToken("<|endoftext|>", special=True)])
    config = json.loads(tokenizer.to_str())
    config["pre_tokenizer"] |= pre_tokenizer_options
    path.write_text(json.dumps(config))
    return str(path)


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
