"""PNG and BMP encoders, written from the format specifications, for testing the image decoder."""

import struct
import zlib

import numpy as np

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6

# Adam7 pass number for each pixel in an 8 x 8 tile of an interlaced PNG.
_ADAM7_PATTERN = (
    "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
)


def png(
    samples, colour=RGB, filters=(0,), palette=None, depth=8, interlaced=False
) -> bytes:
    """Encode a (height, width, channels) array as a PNG, cycling through `filters` by scanline."""
    samples = np.asarray(samples)
    height, width, channels = samples.shape
    bytes_per_pixel = max(1, channels * depth // 8)
    data = bytearray()
    for pass_id in "1234567" if interlaced else [None]:
        prev_scanline = None
        for y in range(height):
            columns = [
                x
                for x in range(width)
                if pass_id in (None, _ADAM7_PATTERN[y % 8][x % 8])
            ]
            if columns:
                scanline = _pack_samples(samples[y, columns].ravel(), depth)
                filter_type, prev_scanline = filters[
                    y % len(filters)
                ], prev_scanline or bytes(len(scanline))
                data.append(filter_type)
                data += bytes(
                    (
                        value
                        - predict(
                            filter_type,
                            scanline,
                            prev_scanline,
                            offset,
                            bytes_per_pixel,
                        )
                    )
                    % 256
                    for offset, value in enumerate(scanline)
                )
                prev_scanline = scanline
    compressed = zlib.compress(data)
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    if palette is not None:
        chunks.insert(1, (b"PLTE", np.asarray(palette, np.uint8).tobytes()))
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        chunk(chunk_type, content) for chunk_type, content in chunks
    )


def chunk(chunk_type: bytes, content: bytes) -> bytes:
    checksum = zlib.crc32(chunk_type + content)
    return (
        struct.pack(">I", len(content))
        + chunk_type
        + content
        + struct.pack(">I", checksum)
    )


def predict(
    filter_type: int, scanline, prev_scanline, offset: int, bytes_per_pixel: int
) -> int:
    """Return a byte's PNG filter prediction from its left, upper and upper-left neighbours."""
    left, upper_left = (
        (scanline[offset - bytes_per_pixel], prev_scanline[offset - bytes_per_pixel])
        if offset >= bytes_per_pixel
        else (0, 0)
    )
    up = prev_scanline[offset]
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def bmp(pixels, top_down=False, palette=None) -> bytes:
    """Encode RGB pixels as a 24-bit BMP, or palette indices as an 8-bit BMP."""
    pixels = np.asarray(pixels, np.uint8)
    height, width, channels = pixels.shape
    scanlines = [row[:, ::-1].tobytes() + bytes(-row.size % 4) for row in pixels]
    data = b"".join(scanlines if top_down else reversed(scanlines))
    colour_table = (
        b""
        if palette is None
        else b"".join(bytes([*entry[::-1], 0]) for entry in palette)
    )
    data_offset = 54 + len(colour_table)
    header = struct.pack(
        "<IiiHHI20x", 40, width, -height if top_down else height, 1, 8 * channels, 0
    )
    return (
        struct.pack("<2sI4xI", b"BM", data_offset + len(data), data_offset)
        + header
        + colour_table
        + data
    )


def _pack_samples(samples, depth: int) -> bytes:
    bits = "".join(format(sample, f"0{depth}b") for sample in samples)
    bits += "0" * (-len(bits) % 8)
    return int(bits, 2).to_bytes(len(bits) // 8, "big")
