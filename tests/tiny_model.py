"""A stub sentence model for tests: an ONNX graph that only performs a token embedding lookup."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest


def write(model_dir: Path, vectors: dict[str, np.ndarray]) -> str:
    """Write model.onnx and tokenizer.json. Each window opens with a marker whose vector is zero."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocab = ["[PAD]", "[UNK]", "[CLS]", *vectors]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {token: i for i, token in enumerate(vocab)}, "[UNK]"
        )
    )
    tokenizer.normalizer = tokenizers.normalizers.Lowercase()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex("[^a-z0-9]+"), "removed"
    )
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 2)]
    )
    tokenizer.enable_truncation(5)

    embeddings = np.stack(list(vectors.values()))
    embeddings = np.vstack(
        [np.ones_like(embeddings[:1]), np.zeros_like(embeddings[:2]), embeddings]
    ).astype(np.float32)
    gather_node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    weights = _encode_message(
        (1, len(embeddings)),
        (1, embeddings.shape[1]),
        (2, 1),
        (8, b"table"),
        (9, embeddings.tobytes()),
    )
    graph = _encode_message(
        (1, gather_node),
        (2, b"tiny"),
        (5, weights),
        (11, _encode_value_info(b"input_ids", 7)),
        (12, _encode_value_info(b"states", 1)),
    )

    model_dir.mkdir(exist_ok=True)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
    )
    return str(model_dir)


def _encode_value_info(name: bytes, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format."""
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
