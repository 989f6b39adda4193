"""Test broadcast and join-based text encoding, linear maps, and pretrained model preprocessing."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from dustjacket.kernels.arrays import to_list_array
from dustjacket.kernels.codecs import ImageBand, DecodedImage
from dustjacket.operators import pretrained
from dustjacket.operators.linear import AffineMap, linear_discriminant
from dustjacket.operators.moments import compute_moments
from dustjacket.operators.text_encoder import MeanTokenEncoder
from dustjacket.sources.tables import read_table
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows


def test_join_fallback_for_large_vocabulary_matches_broadcast(spark, awkward_tables):
    weights = read_table(spark, awkward_tables, "text_weights")
    df = read_table(spark, awkward_tables, "cover_vectors").select(
        "cover_id", "description"
    )
    broadcast_df = MeanTokenEncoder(weights).embed(df, "description", "vector")
    joined_df = MeanTokenEncoder(weights, max_broadcast_tokens=3).embed(
        df, "description", "vector"
    )
    assert "Python" not in get_executed_plan(joined_df)
    assert joined_df.dtypes == broadcast_df.dtypes
    assert_same_rows(joined_df, collect_rows(broadcast_df), tolerance=0)


def test_reloaded_affine_map_transforms_new_vectors(spark, tmp_path):
    AffineMap(np.array([[1.0, 2.0]]), np.ones(2), np.array([10.0])).save(
        spark, f"{tmp_path}/map"
    )
    df = spark.createDataFrame([([2.0, 3.0],), (None,)], "vector array<float>")
    affine_map = AffineMap.load(spark, f"{tmp_path}/map")
    assert collect_rows(df.select(affine_map("vector"))) == [([15.0],), (None,)]


def test_ridge_regression_does_not_hang_after_fork():
    script = """
import os
import numpy as np
from dustjacket.operators.linear import Moments, ridge_regression
if os.fork() == 0:
    os._exit(0)
ridge_regression(Moments(1, np.zeros(512), np.zeros(512), np.eye(512), np.eye(512)), 100)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        timeout=60,
        check=True,
    )


def test_linear_discriminant_recovers_true_log_odds(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random((20_000, 1)) < 0.2).astype(float)
    features = rng.normal(size=(20_000, 2)) + labels * [2, 0]
    df = spark.createDataFrame(
        pa.table({"x": to_list_array(features), "y": to_list_array(labels)})
    )
    model = linear_discriminant(compute_moments(df, "x", "y"))
    actual = [*model.weights[0], *model.centre, *model.offset]
    assert actual == pytest.approx([2, 0, 1, 0, np.log(0.2 / 0.8)], abs=0.07)


@pytest.mark.parametrize("size", [(60, 30), (900, 450)])
def test_images_are_centre_cropped_and_normalised(size):
    pixels = np.zeros((*size, 3), np.uint8)
    pixels[size[0] // 6 : -size[0] // 6, : size[1] // 2] = (255, 51, 0)
    bands = (
        ImageBand(range(y, size[0], 2), range(size[1]), pixels[y::2]) for y in (0, 1)
    )
    prepared = pretrained.PretrainedEncoder("unused").prepare(
        DecodedImage(size[1], size[0], bands)
    )
    denormalised = (
        prepared.transpose(1, 2, 0) * pretrained.CHANNEL_STDS + pretrained.CHANNEL_MEANS
    )
    assert prepared.shape == (3, 224, 224) and prepared.dtype == np.float32
    assert np.allclose(denormalised[:, :95], (1, 0.2, 0), atol=1e-5)
    assert np.allclose(denormalised[:, 130:], 0, atol=1e-5)


def test_long_texts_are_encoded_in_windows_without_truncation():
    tokenizer = Tokenizer(
        models.WordLevel({"<s>": 0, "</s>": 1, "sea": 2, "salt": 3}, "<s>")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "<s> $A </s>", None, [("<s>", 0), ("</s>", 1)]
    )

    def compute_token_frequencies(ids):
        assert ids.shape[1] <= 77 and (ids[:, 0] == 0).all() and (ids[:, -1] == 1).all()
        return np.stack(
            [(ids[:, 1:-1] == token_id).mean(axis=1) for token_id in (2, 3)], axis=1
        )

    def encode(*texts):
        encoded = pretrained.encode_in_windows(
            texts, tokenizer, compute_token_frequencies
        )
        return [tuple(row.values()) for row in encoded.to_pylist()]

    expected = [(200, 200, [0.95, 0.05]), (0, 0, None), (1, 1, [0.0, 1.0])]
    assert_same_rows(encode("sea " * 190 + "salt " * 10, " ", "salt"), expected, 1e-6)
    assert encode(None) == [(0, 0, None)]
