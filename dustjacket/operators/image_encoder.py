"""Encode images as embedding vectors."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustjacket.kernels.arrays import to_list_array
from dustjacket.kernels.codecs import DecodedImage
from dustjacket.operators.joins import collect_if_small
from dustjacket.operators.pictures import USABLE, Bodies, classify_image, map_images

GRID = 4
CHANNELS = ("red", "green", "blue")

_CELL_ONE_HOT = np.eye(GRID)
_IMAGE_BATCH_SIZE = 64
_MAX_WEIGHT_ROWS = 4096


class ImageEncoder(Protocol):
    """An image model. It is serialized to the executors, so it must be small or load lazily."""

    def prepare(self, image: DecodedImage) -> np.ndarray:
        """Preprocess an image of any size into a fixed-shape model input."""

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        """Return one embedding per image in a preprocessed batch."""


@dataclass(frozen=True)
class GridImageEncoder:
    """A linear model over the mean colour of each cell in a 4 x 4 image grid."""

    weights: np.ndarray

    @classmethod
    def from_table(cls, image_weights: DataFrame) -> "GridImageEncoder":
        """Load the model from rows of ``grid_x``, ``grid_y``, ``channel`` and ``weights``."""
        table = collect_if_small(image_weights, _MAX_WEIGHT_ROWS)
        if not table:
            raise ValueError(
                "The image model needs one row for each grid cell and channel"
            )
        rows = table.to_pylist()
        weights = np.zeros((GRID, GRID, len(CHANNELS), len(rows[0]["weights"])))
        for row in rows:
            weights[
                row["grid_y"], row["grid_x"], CHANNELS.index(row["channel"])
            ] += row["weights"]
        return cls(weights.reshape(-1, weights.shape[-1]))

    def prepare(self, image: DecodedImage) -> np.ndarray:
        """Return per-cell channel means in [-0.5, 0.5], with 0 for empty cells of a tiny image."""
        sums, areas = weighted_sums(image, _grid_weights)
        return ((sums / np.maximum(areas, 1) / 255 - 0.5) * (areas > 0)).ravel()

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives an image the same embedding regardless of its batch.
        return np.einsum("pf,fd->pd", inputs, self.weights)


def embed_pictures(
    rows: DataFrame, encoder: ImageEncoder, output: str = "image_embedding"
) -> DataFrame:
    """Decode ``body`` and add the decoding ``outcome`` and, for usable images, the embedding."""

    def embed_batch(payloads: Bodies) -> dict[str, pa.Array]:
        outcomes, embeddings = encode_images(payloads, encoder)
        return {"outcome": outcomes, output: embeddings}

    return map_images(rows, embed_batch, f"outcome string, {output} array<float>")


def encode_images(payloads: Bodies, encoder: ImageEncoder) -> tuple[pa.Array, pa.Array]:
    """Batch-encode images within a task and return their outcomes and nullable embeddings."""
    outcomes, batch, embeddings = [], [], []
    for payload in payloads:
        outcome, model_input = classify_image(payload, encoder.prepare)
        outcomes.append(outcome)
        if outcome == USABLE:
            batch.append(model_input)
        if len(batch) == _IMAGE_BATCH_SIZE:
            embeddings.append(encoder.encode(np.stack(batch)))
            batch = []
    if batch:
        embeddings.append(encoder.encode(np.stack(batch)))
    matrix = np.concatenate(embeddings or [np.empty((0, 0))], dtype=np.float32)
    return pa.array(outcomes, pa.string()), to_list_array(
        matrix, np.array(outcomes) == USABLE
    )


def weighted_sums(
    image: DecodedImage, weight_fn: Callable[[np.ndarray, int], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Downsample an image band by band into square grids of colour sums and total weights.

    ``weight_fn(positions, length)`` returns how much each input position along an axis of that
    length contributes to each output position.
    """
    sums = total_weights = 0
    for rows, columns, pixels in image.bands:
        y_weights = weight_fn(np.arange(rows.start, rows.stop, rows.step), image.height)
        x_weights = weight_fn(
            np.arange(columns.start, columns.stop, columns.step), image.width
        )
        sums += x_weights @ (y_weights @ pixels.reshape(len(rows), -1)).reshape(
            len(y_weights), -1, 3
        )
        total_weights += (
            y_weights.sum(axis=1)[:, None, None] * x_weights.sum(axis=1)[:, None]
        )
    return sums, total_weights


def _grid_weights(positions: np.ndarray, length: int) -> np.ndarray:
    return _CELL_ONE_HOT.take(positions * GRID // length, axis=1)
