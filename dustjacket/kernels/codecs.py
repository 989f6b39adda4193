"""Decode downloaded image bytes into RGB pixels, one band of scanlines at a time.

PNG and uncompressed BMP need only zlib and NumPy. All other formats, including JPEG, use Pillow.
There is no size limit: if a header overstates the dimensions, decoding fails at the end of the data.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterator
from importlib.util import find_spec
from typing import NamedTuple

import numpy as np

from dustjacket.kernels.arrays import spans

_BAND_PIXELS = 1 << 21

# JPEG markers: start of image (SOI), start of scan (SOS) and end of image (EOI).
_JPEG_START = b"\xff\xd8\xff"
_JPEG_SCAN = b"\xff\xda"
_JPEG_END = b"\xff\xd9"
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel by PNG colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
_PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Passes by PNG interlace method (none, Adam7): first column, first row, column step, row step.
_PNG_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (4, 0, 8, 8),
        (0, 4, 4, 8),
        (2, 0, 4, 4),
        (0, 2, 2, 4),
        (1, 0, 2, 2),
        (0, 1, 1, 2),
    ],
}


class ImageBand(NamedTuple):
    """The RGB pixels at the given ``lines`` and ``columns`` of an image."""

    lines: range
    columns: range
    pixels: np.ndarray


class DecodedImage(NamedTuple):
    """Image dimensions and lazily decoded bands that cover every pixel exactly once."""

    width: int
    height: int
    bands: Iterator[ImageBand]


class MissingDecoderError(RuntimeError):
    """Raised when a potentially valid image needs a decoder that is not installed."""


def require_jpeg_decoder() -> None:
    if find_spec("PIL") is None:
        raise MissingDecoderError(
            "JPEG covers cannot be read unless every machine has pillow"
        )


def whole_raster(image: DecodedImage) -> np.ndarray:
    """Assemble all bands into a uint8 array of shape (height, width, 3)."""
    bands = list(image.bands)
    raster = np.empty((image.height, image.width, 3), np.uint8)
    for lines, columns, pixels in bands:
        raster[lines.start : lines.stop : lines.step, columns.start :: columns.step] = (
            pixels
        )
    return raster


def decode_image[T](
    body: bytes, summarise: Callable[[DecodedImage], T] = whole_raster
) -> T | None:
    """Apply ``summarise`` to the decoded image, or return None if it cannot be fully decoded.

    Greyscale and palette images are expanded to RGB, alpha is dropped and no colour correction is
    applied. Without Pillow, a complete JPEG raises ``MissingDecoderError`` so that it is not
    mistaken for a corrupt file.
    """
    try:
        if body.startswith(_PNG_SIGNATURE):
            return summarise(_open_png(body))
        if body.startswith(b"BM") and body[30:34] == bytes(4):
            return summarise(_open_bmp(body))
        return summarise(_open_with_pillow(body))
    except (ValueError, LookupError, struct.error, zlib.error):
        return None


def _open_png(body: bytes) -> DecodedImage:
    chunks = _read_png_chunks(body)
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    _check_shape(width, height, depth, (1, 2, 4, 8, 16))
    channels = _PNG_SAMPLES[colour_type]

    def to_rgb(samples: np.ndarray) -> np.ndarray:
        if colour_type == 3:
            return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
                samples[:, :, 0]
            ]
        if channels < 3:
            return np.repeat(
                samples[:, :, :1] * (255 // (2 ** min(depth, 8) - 1)), 3, axis=2
            )
        return samples[:, :, :3]

    def iter_bands() -> Iterator[ImageBand]:
        decompressor = zlib.decompressobj()
        compressed = chunks[b"IDAT"]
        for x, y, dx, dy in _PNG_PASSES[interlace]:
            columns = range(x, width, dx)
            prev_line = np.uint8(0)
            stride = 1 + (len(columns) * channels * depth + 7) // 8
            for lines in _split_into_bands(range(y, height, dy), columns):
                data = decompressor.decompress(compressed, len(lines) * stride)
                compressed = decompressor.unconsumed_tail
                data = np.frombuffer(data, np.uint8).reshape(len(lines), stride)
                data = _undo_filters(
                    data[:, 0], data[:, 1:], prev_line, max(1, channels * depth // 8)
                )
                samples = _unpack_samples(data, depth, len(columns) * channels)
                prev_line = data[-1]
                yield ImageBand(
                    lines, columns, to_rgb(samples.reshape(len(lines), -1, channels))
                )

    return DecodedImage(width, height, iter_bands())


def _split_into_bands(lines: range, columns: range) -> Iterator[range]:
    if columns:
        yield from (
            lines[span] for span in spans(len(lines), -(-_BAND_PIXELS // len(columns)))
        )


def _read_png_chunks(body: bytes) -> dict[bytes, bytearray]:
    """Return the concatenated data for each chunk type. Raise on a truncated or corrupt file."""
    chunks, start = {}, len(_PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", body, start)
        end = start + 8 + length
        if struct.unpack_from(">I", body, end)[0] != zlib.crc32(body[start + 4 : end]):
            raise ValueError("checksum mismatch")
        chunks.setdefault(chunk_type, bytearray()).extend(body[start + 8 : end])
        start = end + 4
    return chunks


def _undo_filters(
    filters: np.ndarray, lines: np.ndarray, prev_line: np.ndarray, bytes_per_pixel: int
) -> np.ndarray:
    """Reverse each scanline's PNG filter by adding the prediction from the left and upper pixels."""
    filter_types = set(filters.tobytes())
    if filter_types == {0}:
        return lines
    if max(filter_types) > 4:
        raise ValueError("unknown filter")
    if filter_types == {2}:
        return prev_line + lines.cumsum(axis=0, dtype=np.uint8)
    pixels = lines.reshape(len(lines), -1, bytes_per_pixel)
    if filter_types == {1}:
        return pixels.cumsum(axis=1, dtype=np.uint8).reshape(lines.shape)
    # Pixels on the same anti-diagonal are independent, so each diagonal can be vectorised.
    height, width = pixels.shape[:2]
    padded = np.pad(pixels.astype(np.int16), ((1, 0), (1, 0), (0, 0)))
    padded[0, 1:].flat = prev_line
    flat = padded.reshape(-1, bytes_per_pixel)
    masks = {
        kind: (filters == kind).astype(np.int16)[:, None] for kind in filter_types - {0}
    }
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        up_left, up, left, current = (
            flat[diagonal + offset :: width][top:bottom]
            for offset in (0, 1, width + 1, width + 2)
        )
        for kind, line_mask in masks.items():
            current += (
                _filter_predictor(kind, left, up, up_left) * line_mask[top:bottom]
            )
        current &= 255
    return padded[1:, 1:].astype(np.uint8).reshape(lines.shape)


def _filter_predictor(
    kind: int, left: np.ndarray, up: np.ndarray, up_left: np.ndarray
) -> np.ndarray:
    if kind < 3:
        return left if kind == 1 else up
    if kind == 3:
        return (left + up) >> 1
    up_delta = up - up_left
    left_delta = left - up_left
    dist_left = abs(up_delta)
    dist_up = abs(left_delta)
    dist_up_left = abs(up_delta + left_delta)
    fallback = np.where(dist_up <= dist_up_left, up, up_left)
    return np.where(dist_left <= np.minimum(dist_up, dist_up_left), left, fallback)


def _open_bmp(body: bytes) -> DecodedImage:
    offset, header_size, width, signed_height, _, depth = struct.unpack_from(
        "<IIiiHH", body, 10
    )
    height = abs(signed_height)
    _check_shape(width, height, depth, (1, 4, 8, 24, 32))
    stride = (width * depth + 31) // 32 * 4
    data = np.frombuffer(body, np.uint8)[offset : offset + height * stride].reshape(
        height, stride
    )

    def to_rgb(lines: np.ndarray) -> np.ndarray:
        if depth > 8:
            return lines[:, : width * depth // 8].reshape(len(lines), width, -1)[
                :, :, 2::-1
            ]
        palette = np.frombuffer(body[14 + header_size : offset], np.uint8).reshape(
            -1, 4
        )
        return palette[:, 2::-1][_unpack_samples(lines, depth, width)]

    return _image_from_scanlines(data[:: -1 if signed_height > 0 else 1], width, to_rgb)


def _open_with_pillow(body: bytes) -> DecodedImage:
    if body.startswith(_JPEG_START) and _JPEG_END in body.partition(_JPEG_SCAN)[2]:
        require_jpeg_decoder()
    if body.lstrip().startswith(b"<") or find_spec("PIL") is None:
        raise ValueError("not a picture")
    from PIL import Image

    Image.MAX_IMAGE_PIXELS = None
    try:
        with Image.open(io.BytesIO(body)) as image:
            return _image_from_scanlines(
                np.asarray(image.convert("RGB")), image.width, np.asarray
            )
    except (OSError, SyntaxError) as exc:
        raise ValueError("not a picture") from exc


def _image_from_scanlines(
    data: np.ndarray, width: int, to_rgb: Callable
) -> DecodedImage:
    columns = range(width)
    bands = (
        ImageBand(lines, columns, to_rgb(data[lines.start : lines.stop]))
        for lines in _split_into_bands(range(len(data)), columns)
    )
    return DecodedImage(width, len(data), bands)


def _unpack_samples(lines: np.ndarray, depth: int, count: int) -> np.ndarray:
    """Unpack each line's first ``count`` samples to bytes. 16-bit samples keep the high byte."""
    if depth >= 8:
        return lines[:, :: depth // 8][:, :count]
    shifts = np.arange(8 - depth, -1, -depth).astype(np.uint8)
    return ((lines[:, :, None] >> shifts) & (2**depth - 1)).reshape(len(lines), -1)[
        :, :count
    ]


def _check_shape(
    width: int, height: int, depth: int, supported_depths: tuple[int, ...]
) -> None:
    if min(width, height) < 1 or depth not in supported_depths:
        raise ValueError(f"unsupported picture: {width} x {height}, {depth} bits")
