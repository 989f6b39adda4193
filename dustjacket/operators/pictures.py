"""Decode cover images and classify them as usable, placeholders or broken downloads."""

from collections.abc import Callable, Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from dustjacket.functions.columns import evaluate_once
from dustjacket.kernels.codecs import DecodedImage, decode_image, whole_raster

NO_BODY = "no_body"
UNDECODABLE = "undecodable"
PLACEHOLDER = "placeholder"
USABLE = "usable"

Bodies = Iterator[bytes | None]


def map_images(
    rows: DataFrame,
    extract_columns: Callable[[Bodies], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns from ``extract_columns``, computed once per distinct ``body`` in a batch.

    Only ``body`` is sent to the Python worker, and a corrupt body affects only its own row.
    """

    @arrow_udf(schema)
    def decode(bodies: pa.Array) -> pa.Array:
        dict_encoded = bodies.dictionary_encode(null_encoding="encode")
        columns = extract_columns(body.as_py() for body in dict_encoded.dictionary)
        return pa.StructArray.from_arrays(columns.values(), list(columns)).take(
            dict_encoded.indices
        )

    return rows.withColumn("_picture", evaluate_once(decode("body"))).select(
        *rows.columns, "_picture.*"
    )


def inspect_pictures(rows: DataFrame) -> DataFrame:
    """Decode ``body`` and add the ``outcome``, plus dimensions and channel means on success.

    The outcome is ``no_body``, ``undecodable``, ``placeholder`` (exactly 1x1) or ``usable``. It is
    based only on the bytes, because status codes and content types are often wrong.
    """
    mean_fields = "mean_red double, mean_green double, mean_blue double"
    return map_images(
        rows,
        _compute_mean_colours,
        f"outcome string, width int, height int, {mean_fields}",
    )


def decode_pictures(rows: DataFrame) -> DataFrame:
    """Decode ``body`` and add the ``outcome``, dimensions and row-major ``rgb`` bytes."""
    return map_images(
        rows, _decode_rasters, "outcome string, width int, height int, rgb binary"
    )


def is_usable() -> Column:
    """Return whether ``outcome`` indicates a usable image. The result is never null."""
    return col("outcome").eqNullSafe(USABLE)


def classify_image[T](
    body: bytes | None, summarise: Callable[[DecodedImage], T]
) -> tuple[str, T | None]:
    """Decode one body on an executor and return its outcome and summary (None if not decoded)."""
    if not body:
        return NO_BODY, None

    def classify_decoded(image: DecodedImage) -> tuple[str, T]:
        return PLACEHOLDER if image.width == image.height == 1 else USABLE, summarise(
            image
        )

    return decode_image(body, classify_decoded) or (UNDECODABLE, None)


def _describe_images(
    bodies: Bodies,
    extract_fields: Callable[[DecodedImage], list],
    types: dict[str, pa.DataType],
) -> dict[str, pa.Array]:
    """Return each image's outcome and dimensions, then the extracted fields named in ``types``."""
    types = {"outcome": pa.string(), "width": pa.int32(), "height": pa.int32(), **types}
    columns = {name: [] for name in types}
    for body in bodies:
        outcome, fields = classify_image(
            body, lambda image: [image.width, image.height, *extract_fields(image)]
        )
        for column, value in zip_longest(columns.values(), [outcome, *(fields or ())]):
            column.append(value)
    return {name: pa.array(values, types[name]) for name, values in columns.items()}


def _compute_mean_colours(bodies: Bodies) -> dict[str, pa.Array]:
    def compute_channel_means(image: DecodedImage) -> list[float]:
        sums = sum(
            band.pixels.sum(axis=0, dtype=np.int64).sum(axis=0) for band in image.bands
        )
        return (sums / (image.width * image.height)).tolist()

    mean_cols = ("mean_red", "mean_green", "mean_blue")
    return _describe_images(
        bodies, compute_channel_means, dict.fromkeys(mean_cols, pa.float64())
    )


def _decode_rasters(bodies: Bodies) -> dict[str, pa.Array]:
    return _describe_images(
        bodies, lambda image: [whole_raster(image).tobytes()], {"rgb": pa.binary()}
    )
