"""Helpers for applying a kernel to a text column and broadcasting its model to the workers."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from dustjacket.functions.columns import ColumnOrName, evaluate_once
from dustjacket.llm.kernels.ragged import iter_bounded_slices

BATCH_BYTES = 1 << 20
BATCH_ROWS = 4096

TextKernel = Callable[[list[bytes]], dict[str, np.ndarray | pa.Array]]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) batches that bound kernel memory without splitting a text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    return (
        (rows, to_utf8_bytes(texts[rows]))
        for rows in iter_bounded_slices(sizes, max_bytes, BATCH_ROWS)
    )


def apply_text_kernel(
    kernel: TextKernel, schema: str, text: ColumnOrName = "text"
) -> Column:
    """Apply the kernel to each text as an Arrow UDF, returning a struct column with ``schema``."""

    @arrow_udf(schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(kernel(batch)) for _, batch in iter_text_batches(texts)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return apply_kernel(text)


def add_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns; downstream filters do not recompute it."""
    packed = pack_columns(docs, evaluate_once(struct).alias("added"))
    return unpack_columns(packed.select("doc", "added.*"))


def pack_columns(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Nest all columns in a ``doc`` struct so ``extra_cols`` can be added without name collisions."""
    return docs.select(F.struct("*").alias("doc"), *extra_cols)


def unpack_columns(packed: DataFrame) -> DataFrame:
    """Reverse ``pack_columns``. Added columns come last and replace originals of the same name."""
    added_cols = [name for name in packed.columns if name != "doc"]
    doc_cols = [
        name
        for name in packed.schema["doc"].dataType.names
        if name.lower() not in added_cols
    ]
    return packed.select(
        *(col("doc")[name].alias(name) for name in doc_cols), *added_cols
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code.

    Each worker deserializes it once and reuses it across tasks, including any cached state.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
