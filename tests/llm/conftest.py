import os

import pyarrow.parquet as pq
import pytest

from dustjacket.llm.queries import TOKENIZER_NAME
from tests.llm.made_up import write_tokenizer


@pytest.fixture(scope="session")
def sample(sample_tables):
    """Return a function that reads the given columns of a sample table as row tuples."""

    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(f"{sample_tables}/{table_name}.parquet").sort_by(
            columns[0]
        )
        return list(zip(*(table[name].to_pylist() for name in columns)))

    return read_rows


@pytest.fixture(scope="session")
def small_tokenizer(tmp_path_factory) -> str:
    return write_tokenizer(tmp_path_factory.mktemp("tokenizer") / TOKENIZER_NAME)


@pytest.fixture
def installed_tokenizer(monkeypatch, small_tokenizer) -> str:
    """Return the queries' tokenizer path, using the real tokenizer if ``TOKENIZER_DIR`` is set."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR", os.path.dirname(small_tokenizer))
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    return os.path.join(tokenizer_dir, TOKENIZER_NAME)
