"""An encoder that runs a pretrained ONNX sentence embedding model on the executors."""

from __future__ import annotations

import copy
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.encoders.base import Encoder, apply_to_distinct_texts
from shelfscout.matrices import chunk_slices, to_vectors, unit_rows
from shelfscout.sources import files
from shelfscout.workspace import generate_unique_id, get_shared_dir

MODEL_FILES = ("model.onnx", "tokenizer.json")
WINDOW_TOKENS = 128
WINDOWS_PER_CALL = 32


class SentenceModelEncoder(Encoder):
    """Mean-pools the hidden states of the model in ``folder`` and L2-normalizes the result.

    The model takes ``input_ids`` (and optionally ``attention_mask`` and ``token_type_ids``) and returns
    one hidden state per token as its first output. Texts longer than ``window`` tokens are split into
    windows, never truncated. ``head`` is an optional linear layer after pooling, trained during
    fine-tuning. Spark distributes the files to each executor once, regardless of size.
    """

    kind = "sentence_model"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: int = WINDOW_TOKENS,
        head: np.ndarray | None = None,
    ):
        self.folder = folder
        self.window = window
        self.head = head
        self._shipped = [
            _distribute_file(spark, f"{folder}/{name}") for name in MODEL_FILES
        ]
        self.width = (
            _OnnxModel(self._shipped, window).width if head is None else head.shape[1]
        )
        self._file_digests = b"".join(map(_file_digest, self._shipped))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, settings: dict
    ) -> SentenceModelEncoder:
        head = None if settings["head"] is None else np.array(settings["head"])
        return cls(spark, path, settings["window"], head)

    def with_layer(self, layer: np.ndarray) -> SentenceModelEncoder:
        """Return a copy of this encoder with a linear layer appended."""
        encoder = copy.copy(self)
        encoder.head, encoder.width = (
            layer if self.head is None else self.head @ layer
        ), layer.shape[1]
        return encoder

    def encode(
        self, df: DataFrame, text_col: str, output_col: str = "embedding"
    ) -> DataFrame:
        return apply_to_distinct_texts(
            df,
            text_col,
            lambda texts_df: self.encode_distinct(texts_df, "text", output_col).drop(
                "text"
            ),
        )

    def encode_distinct(
        self, df: DataFrame, text_col: str, output_col: str = "embedding"
    ) -> DataFrame:
        """Encode texts that are already deduplicated, avoiding the shuffle in ``encode``."""
        return df.withColumn(output_col, self._embed(text_col))

    def _digest(self) -> str:
        head_bytes = b"" if self.head is None else self.head.tobytes()
        return hashlib.sha256(
            self._file_digests + head_bytes + str(self.window).encode()
        ).hexdigest()

    def _save_weights(self, spark: SparkSession, path: str) -> dict:
        for name, shipped in zip(MODEL_FILES, self._shipped):
            files.copy(spark, f"file:{SparkFiles.get(shipped)}", f"{path}/{name}")
        return {
            "window": self.window,
            "head": None if self.head is None else self.head.tolist(),
        }

    def _embed(self, text_col: str) -> Column:
        shipped = self._shipped
        window = self.window
        head = self.head

        @F.arrow_udf("array<double>")
        def run_sentence_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _OnnxModel(shipped, window)
            for texts in batches:
                pooled = model.pooled_states(texts.fill_null("").to_pylist())
                yield to_vectors(unit_rows(pooled if head is None else pooled @ head))

        return run_sentence_model.asNondeterministic()(text_col)


def _distribute_file(spark: SparkSession, path: str) -> str:
    """Distribute a file to the executors as a uniquely named copy, because SparkFiles looks files up by name."""
    name = f"shelfscout-{generate_unique_id()}"
    files.copy(
        spark,
        path,
        staging_path := files.qualify_path(spark, f"{get_shared_dir(spark)}/{name}"),
    )
    spark.sparkContext.addFile(staging_path)
    return name


def _file_digest(shipped: str) -> bytes:
    with open(SparkFiles.get(shipped), "rb") as file:
        return hashlib.file_digest(file, "sha256").digest()


class _OnnxModel:
    """Per-task tokenizer and ONNX inference session, loaded from SparkFiles."""

    def __init__(self, shipped: Sequence[str], window: int):
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "Sentence models need the packages onnxruntime and tokenizers."
            ) from error

        model_path, tokenizer_path = map(SparkFiles.get, shipped)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            model_path, options, providers=["CPUExecutionProvider"]
        )
        self._inputs = [model_input.name for model_input in self._session.get_inputs()]
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window = window - self._tokenizer.num_special_tokens_to_add(False)
        self.width = self._summed_states([[0]]).shape[1]

    def pooled_states(self, texts: list[str]) -> np.ndarray:
        """Sum each text's hidden states, which is equivalent to mean pooling after normalization."""
        windows = [
            (row, token_ids)
            for row, text in enumerate(texts)
            for token_ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        pooled = np.zeros((len(texts), self.width))
        for batch_slice in chunk_slices(len(windows), WINDOWS_PER_CALL):
            rows, token_ids = zip(*windows[batch_slice])
            np.add.at(pooled, list(rows), self._summed_states(token_ids))
        return pooled

    def _windows(self, text: str) -> list[list[int]]:
        """Tokenize the full text into windows of token ids, each with the model's special tokens."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        if len(encoding) == 0:
            return []
        encoding.truncate(self._window)
        first_window = self._tokenizer.post_process(encoding)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _summed_states(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(token_ids) for token_ids in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.zeros(mask.shape, dtype=np.int64)
        input_ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        hidden_states = self._session.run(
            None, {name: available_inputs[name] for name in self._inputs}
        )[0]
        return (hidden_states * mask[:, :, None]).sum(axis=1, dtype=np.float64)
