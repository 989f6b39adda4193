"""Brute-force references for logic SQL cannot express, implemented independently of the library."""

import re
import struct
import zlib
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from dustjacket.queries.shared_sql import (
    DUMP_EDITIONS,
    EXPORTED_VECTORS,
    PLAIN_DESCRIPTION,
)
from tests.comparing import run_sql
from tests.picture_files import GREY, PALETTE, RGB, RGBA, chunk, predict


@cache
def pixels_of(body: bytes | None) -> np.ndarray | None:
    """Decode a complete 8-bit PNG or 24-bit BMP into RGB pixels."""
    if (
        body
        and body.startswith(b"BM")
        and struct.unpack_from("<I", body, 2)[0] == len(body)
    ):
        width, height = struct.unpack_from("<ii", body, 18)
        row_offsets = range(54, len(body), (len(body) - 54) // height)
        scanlines = [
            list(body[start : start + 3 * width]) for start in reversed(row_offsets)
        ]
        return np.array(scanlines).reshape(height, width, 3)[:, :, ::-1]
    if not body or not body.endswith(chunk(b"IEND", b"")):
        return None
    chunks, offset = {}, 8
    while offset < len(body):
        length, type_code = struct.unpack_from(">I4s", body, offset)
        chunks[type_code] = (
            chunks.get(type_code, b"") + body[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = {GREY: 1, PALETTE: 1, RGB: 3, RGBA: 4}[colour_type]
    data = iter(zlib.decompress(chunks[b"IDAT"]))
    scanlines = [[0] * (width * channels)]
    for _ in range(height):
        type_code, line = next(data), []
        for offset in range(width * channels):
            line.append(
                (next(data) + predict(type_code, line, scanlines[-1], offset, channels))
                % 256
            )
        scanlines.append(line)
    samples = np.array(scanlines[1:]).reshape(height, width, channels)
    if colour_type == PALETTE:
        return np.array(list(chunks[b"PLTE"])).reshape(-1, 3)[samples[:, :, 0]]
    return samples[:, :, [0, 0, 0] if colour_type == GREY else [0, 1, 2]]


def classify_cover(body: bytes | None) -> str:
    if not body:
        return "no_body"
    if pixels_of(body) is None:
        return "undecodable"
    return "placeholder" if pixels_of(body).size == 3 else "usable"


def is_valid(vector: list | None) -> bool:
    return (
        bool(vector)
        and len(vector) == 512
        and None not in vector
        and np.isfinite(vector).all()
    )


def cosine(a, b) -> float:
    a, b = np.asarray(a, float), np.asarray(b, float)
    norm_product = np.sqrt((a * a).sum() * (b * b).sum())
    return float((a * b).sum() / norm_product) if norm_product else 0.0


def squared_distances(points, targets) -> np.ndarray:
    targets = np.asarray(targets, float).reshape(-1, 512)
    distances = [((targets - point) ** 2).sum(axis=1) for point in points]
    return np.array(distances).reshape(len(points), len(targets))


def rank_and_deduplicate(query, candidates: list[dict]) -> list[tuple[dict, float]]:
    """Rank candidates by descending cosine similarity, keeping the first per (title, score).

    Ties are broken by input order.
    """
    unique = {}
    for row in candidates:
        unique.setdefault((row["title"], cosine(query, row["vector"])), row)
    return sorted(
        ((row, score) for (_, score), row in unique.items()), key=lambda hit: -hit[1]
    )


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = scores[labels][:, None] - scores[~labels]
    return float((np.sign(score_diffs).mean() + 1) / 2)


class InMemoryTables:
    """An in-memory view of a directory of input tables."""

    def __init__(self, folder: str):
        self.folder = folder

    @cache
    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        return run_sql(self.folder, statement).to_pylist()

    @cached_property
    def editions(self) -> list[dict]:
        return self.sql(f"WITH {DUMP_EDITIONS} FROM editions")

    @cached_property
    def selected(self) -> list[dict]:
        return [edition for edition in self.editions if edition["selected"]]

    @cached_property
    def exported(self) -> list[dict]:
        return self.sql(f"WITH {EXPORTED_VECTORS} FROM exported ORDER BY export_id")

    @cached_property
    def covers(self) -> list[dict]:
        """Corpus rows with a valid ``vector``, sorted by ``cover_id``."""
        rows = self.sql(
            f"SELECT *, {PLAIN_DESCRIPTION} AS text FROM cover_vectors ORDER BY cover_id"
        )
        return [
            {**row, "vector": np.array(row["image_embedding"])}
            for row in rows
            if is_valid(row["image_embedding"])
        ]

    @cached_property
    def cover_matrix(self) -> np.ndarray:
        return np.array([cover["vector"] for cover in self.covers]).reshape(-1, 512)

    @cached_property
    def probes(self) -> dict[int, list[float]]:
        vectors = {
            row["probe_id"]: row["query_embedding"]
            for row in self.rows("query_vectors")
        }
        return {
            probe_id: vector for probe_id, vector in vectors.items() if is_valid(vector)
        }

    @cached_property
    def sentences(self) -> dict[int, np.ndarray]:
        rows = self.rows("query_sentences")
        vectors = {row["query_id"]: self.text_vector(row["sentence"]) for row in rows}
        return {
            query_id: vector
            for query_id, vector in vectors.items()
            if vector is not None
        }

    @cached_property
    def responses(self) -> list[dict]:
        """Cover responses sorted by fetch time, oldest first."""
        rows = self.rows("cover_responses")
        return sorted(rows, key=lambda row: (row["fetched_at"], row["response_id"]))

    @cached_property
    def latest(self) -> dict[str, dict]:
        return {row["image_url"]: row for row in self.responses}

    def body_at(self, url: str | None) -> bytes | None:
        return self.latest.get(url, {}).get("body")

    def vector_at(self, url: str | None) -> np.ndarray | None:
        return self.image_vector(self.body_at(url))

    @cache
    def image_vector(self, body: bytes | None) -> np.ndarray | None:
        if classify_cover(body) != "usable":
            return None
        pixels, embedding = pixels_of(body), np.zeros(512)
        y, x = np.indices(pixels.shape[:2])
        for row in self.rows("image_weights"):
            cell_mask = (4 * x // x.shape[1] == row["grid_x"]) & (
                4 * y // len(y) == row["grid_y"]
            )
            if cell_mask.any():
                mean = pixels[cell_mask][
                    :, ["red", "green", "blue"].index(row["channel"])
                ].mean()
                embedding += np.array(row["weights"]) * (mean / 255 - 0.5)
        return embedding.astype(np.float32).astype(float)

    @cache
    def text_vector(self, text: str | None) -> np.ndarray | None:
        weights = {row["token"]: row["weights"] for row in self.rows("text_weights")}
        tokens = (word.lower() for word in re.findall("[A-Za-z0-9]+", text or ""))
        vectors = [weights[token] for token in tokens if token in weights]
        return (
            np.mean(vectors, axis=0).astype(np.float32).astype(float)
            if vectors
            else None
        )
