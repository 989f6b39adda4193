"""Encoders that run a pretrained image-text model (CLIP ViT-B/32) with ONNX Runtime.

The model directory holds the standard export: ``vision_model.onnx``, ``text_model.onnx`` and
``tokenizer.json``. Spark copies the directory to each executor once. Each task loads a model once
for all its rows, using a GPU if ONNX Runtime finds one.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from dustjacket.functions.columns import ColumnOrName, evaluate_once
from dustjacket.kernels.arrays import spans, to_list_array
from dustjacket.kernels.codecs import DecodedImage
from dustjacket.operators.image_encoder import weighted_sums
from dustjacket.operators.text_encoder import ENCODED_TEXT_SCHEMA, flatten_encoded

# The model's input size, and the channel means and standard deviations it was trained with.
INPUT_SIZE = 224
CHANNEL_MEANS = (0.48145466, 0.4578275, 0.40821073)
CHANNEL_STDS = (0.26862954, 0.26130258, 0.27577711)
# Maximum sequence length of the text model, in tokens.
CONTEXT_LENGTH = 77

_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class PretrainedEncoder:
    """Encodes images and text into a shared embedding space."""

    folder_name: str

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PretrainedEncoder":
        """Create an encoder from ``model_dir``, which must be on shared storage on a cluster."""
        spark.sparkContext.addFile(model_dir, recursive=True)
        return cls(PurePosixPath(model_dir).name)

    def prepare(self, image: DecodedImage) -> np.ndarray:
        """Centre-crop to a square, resize and normalise, returning a channels-first array."""
        weight_fn = partial(_bicubic_weights, side=min(image.width, image.height))
        resized = np.clip(np.divide(*weighted_sums(image, weight_fn)), 0, 255) / 255
        normalised = (resized - CHANNEL_MEANS) / CHANNEL_STDS
        return normalised.transpose(2, 0, 1).astype(np.float32)

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        return self._vision.run(["image_embeds"], {"pixel_values": inputs})[0]

    def embed(self, df: DataFrame, text: ColumnOrName, output: str) -> DataFrame:
        """Embed text using the text encoder interface, averaging over windows for long texts."""

        @arrow_udf(ENCODED_TEXT_SCHEMA)
        def encode_texts(texts: pa.Array) -> pa.Array:
            return encode_in_windows(texts.to_pylist(), self._tokenizer, self._run_text)

        encoded_df = df.withColumn("_encoded", evaluate_once(encode_texts(text)))
        return flatten_encoded(encoded_df, df.columns, output)

    def _run_text(self, input_ids: np.ndarray) -> np.ndarray:
        inputs = {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        input_feed = {node.name: inputs[node.name] for node in self._text.get_inputs()}
        return self._text.run(["text_embeds"], input_feed)[0]

    @cached_property
    def _vision(self):
        return _create_onnx_session(self._file("vision_model.onnx"))

    @cached_property
    def _text(self):
        return _create_onnx_session(self._file("text_model.onnx"))

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._file("tokenizer.json"))

    def _file(self, name: str) -> str:
        return SparkFiles.get(f"{self.folder_name}/{name}")


def encode_in_windows(
    texts: list[str | None], tokenizer, model: Callable[[np.ndarray], np.ndarray]
) -> pa.StructArray:
    """Return each text's token count and token-weighted mean window embedding. Runs on executors."""
    tokenizer.no_padding()
    tokenizer.enable_truncation(CONTEXT_LENGTH)
    n_tokens = np.zeros(len(texts), np.int32)
    # Batch windows of equal length together to avoid padding.
    windows_by_length = defaultdict(list)
    for text_index, encoding in enumerate(
        tokenizer.encode_batch([text or "" for text in texts])
    ):
        for window in (encoding, *encoding.overflowing):
            if token_count := window.special_tokens_mask.count(0):
                n_tokens[text_index] += token_count
                windows_by_length[len(window.ids)].append(
                    (text_index, token_count, window.ids)
                )
    sums = defaultdict(float)
    for windows in windows_by_length.values():
        for span in spans(len(windows), _WINDOW_BATCH_SIZE):
            text_indices, weights, input_ids = zip(*windows[span])
            for text_index, weight, vector in zip(
                text_indices, weights, model(np.array(input_ids))
            ):
                sums[text_index] += weight * vector.astype(np.float64)
    means = np.array(
        [sums[text_index] / n_tokens[text_index] for text_index in sorted(sums)],
        ndmin=2,
    )
    columns = [
        n_tokens,
        n_tokens,
        to_list_array(means.astype(np.float32), n_tokens > 0),
    ]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "embedding"])


def _create_onnx_session(path: str):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    providers = [
        name for name in _PROVIDERS if name in onnxruntime.get_available_providers()
    ]
    return onnxruntime.InferenceSession(path, options, providers)


def _bicubic_weights(positions: np.ndarray, length: int, side: int) -> np.ndarray:
    """Return weights that resample the central ``side`` of ``length`` pixels to ``INPUT_SIZE``."""
    scale = side / INPUT_SIZE
    centres = (length - side) / 2 + (np.arange(INPUT_SIZE) + 0.5) * scale
    # Widen the kernel when downsampling so that every source pixel contributes (antialiasing).
    x = np.abs(positions + 0.5 - centres[:, None]) / max(scale, 1)
    inner = np.polyval([1.5, -2.5, 0, 1], x)
    outer = np.polyval([-0.5, 2.5, -4, 2], x)
    return np.select([x < 1, x < 2], [inner, outer]).astype(np.float32)
