"""Test image decoding on files from the test suite's own encoder, some deliberately corrupted."""

import struct
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dustjacket.kernels import codecs
from dustjacket.kernels.codecs import MissingDecoderError, decode_image
from dustjacket.operators.image_encoder import GridImageEncoder
from dustjacket.operators.pictures import classify_image
from tests.picture_files import GREY, GREY_ALPHA, PALETTE, RGB, RGBA, bmp, chunk, png

RNG = np.random.default_rng(0)
SIZES = [(1, 1), (1, 6), (5, 1), (2, 3), (11, 13)]
CHANNELS = {GREY: [0, 0, 0], GREY_ALPHA: [0, 0, 0], RGB: [0, 1, 2], RGBA: [0, 1, 2]}
SAMPLES_PER_PIXEL = {GREY: 1, GREY_ALPHA: 2, RGB: 3, RGBA: 4}


@pytest.fixture(params=[1, 30, 10**6])
def any_bands(request, monkeypatch):
    """Set the decoder's band size to one scanline, a few scanlines, or the whole image."""
    monkeypatch.setattr(codecs, "_BAND_PIXELS", request.param)


@pytest.mark.usefixtures("any_bands")
@pytest.mark.parametrize("colour", CHANNELS)
@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 0, 3, 1, 2)])
@pytest.mark.parametrize("interlaced", [False, True])
def test_png(colour, filters, interlaced):
    for size in SIZES:
        samples = RNG.integers(0, 256, (*size, SAMPLES_PER_PIXEL[colour]))
        body = png(samples, colour, filters, interlaced=interlaced)
        np.testing.assert_array_equal(
            decode_image(body), samples[:, :, CHANNELS[colour]]
        )


@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_png_low_bit_depth(depth):
    levels = RNG.integers(0, 2**depth, (5, 11, 1))
    palette = RNG.integers(0, 256, (2**depth, 3))
    decoded_indexed = decode_image(png(levels, PALETTE, (1, 4), palette, depth))
    np.testing.assert_array_equal(decoded_indexed, palette[levels[:, :, 0]])
    greyscale = decode_image(png(levels, GREY, depth=depth))
    np.testing.assert_array_equal(
        greyscale, np.repeat(levels * 255 // (2**depth - 1), 3, axis=2)
    )


def test_png_16_bit_depth():
    samples = RNG.integers(0, 2**16, (4, 5, 3))
    np.testing.assert_array_equal(
        decode_image(png(samples, filters=(4,), depth=16)), samples >> 8
    )


@pytest.mark.usefixtures("any_bands")
@pytest.mark.parametrize("top_down", [False, True])
def test_bmp(top_down):
    for size in SIZES:
        pixels = RNG.integers(0, 256, (*size, 3))
        palette = RNG.integers(0, 256, (256, 3))
        np.testing.assert_array_equal(decode_image(bmp(pixels, top_down)), pixels)
        decoded_indexed = decode_image(bmp(pixels[:, :, :1], top_down, palette))
        np.testing.assert_array_equal(decoded_indexed, palette[pixels[:, :, 0]])


@pytest.mark.parametrize("write", [png, bmp])
def test_truncated_file_does_not_decode(write):
    body = write(RNG.integers(0, 256, (3, 4, 3)))
    assert all(decode_image(body[:length]) is None for length in range(len(body)))


def test_large_image_is_usable_with_bounded_memory():
    header = struct.pack(">IIBBBBB", 10_001, 10_000, 1, GREY, 0, 0, 0)
    scanlines = (b"\0" + b"\xff" * 1251) * 2500 + bytes(1252) * 7500
    chunks = (b"IHDR", header), (b"IDAT", zlib.compress(scanlines)), (b"IEND", b"")
    body = png(np.zeros((1, 1, 3), int))[:8] + b"".join(chunk(*part) for part in chunks)
    tracemalloc.start()
    outcome, cells = classify_image(body, GridImageEncoder(np.ones((48, 1))).prepare)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        outcome == "usable"
        and cells.tolist() == [0.5] * 12 + [-0.5] * 36
        and peak_bytes < 10**8
    )


def test_complete_jpeg_raises_when_decoder_is_missing(monkeypatch):
    monkeypatch.setattr(codecs, "find_spec", lambda name: None)
    jpeg_stub = b"\xff\xd8\xff\xe0 header \xff\xda pixels \xff\xd9"
    with pytest.raises(MissingDecoderError, match="pillow"):
        decode_image(jpeg_stub)
    assert decode_image(jpeg_stub[:-3]) is None


def test_rejects_image_with_oversized_header_dimensions():
    body = png(np.zeros((2, 2, 3), int))
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", 100_000, 100_000, 8, RGB, 0, 0, 0))
    assert decode_image(body[:8] + header + body[8 + len(header) :]) is None


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 60), st.binary(min_size=1, max_size=4))
def test_corrupt_headers_never_raise(pos, noise):
    pixels = np.arange(36).reshape(3, 4, 3)
    bmp_body, png_body = bmp(pixels), png(pixels)
    header = (
        png_body[16:29][: pos % 13] + noise + png_body[16:29][pos % 13 + len(noise) :]
    )[:13]
    for body in (
        bmp_body[:pos] + noise + bmp_body[pos + len(noise) :],
        png_body[:8] + chunk(b"IHDR", header) + png_body[33:],
    ):
        decoded = decode_image(body)
        assert decoded is None or decoded.shape[2] == 3


def test_decodes_jpeg_when_pillow_is_installed(tmp_path):
    pil_image = pytest.importorskip("PIL.Image")
    pil_image.new("RGB", (6, 4), (200, 100, 50)).save(tmp_path / "cover.jpg")
    body = (tmp_path / "cover.jpg").read_bytes()
    np.testing.assert_allclose(
        decode_image(body), np.full((4, 6, 3), (200, 100, 50)), atol=3
    )
    assert decode_image(body[:200]) is None
