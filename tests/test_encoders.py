"""Tests that all encoders satisfy the same contract and encode text without truncation."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfscout.bounded import BROADCAST_BYTES_SETTING
from shelfscout.encoders import HashingEncoder, SentenceModelEncoder, load_encoder
from shelfscout.encoders.token_vectors import Vocabulary
from shelfscout.encoders.tokenizing import TokenOccurrences
from shelfscout.functions.text import tokens
from shelfscout.operators.pairs import text_pairs
from shelfscout.plans import inputs, tuning
from shelfscout.tuning.sentence_head import LearningRateSchedule, fine_tune
from tests import brute_force, tiny_model
from tests.helpers import frame, get_shuffle_write_bytes

TEXTS = [
    "oak table",
    "Table, OAK!",
    "oak table",
    "oak oak lamp zzz",
    "",
    None,
    "диван",
    "red " * 3000 + "vase " * 2000,
]


def encoded(spark, encoder) -> np.ndarray:
    encoded_df = encoder.encode(
        frame(spark, "number int, words string", list(enumerate(TEXTS))),
        "words",
        "vector",
    )
    assert encoded_df.columns == ["number", "words", "vector"]
    return np.array([row.vector for row in encoded_df.orderBy("number").collect()])


def expected_vectors(weights: dict[str, np.ndarray]) -> np.ndarray:
    return brute_force.encode([text or "" for text in TEXTS], weights)


def save_and_reload(spark, encoder, tmp_path):
    encoder.save(spark, f"{tmp_path}/saved")
    return load_encoder(spark, f"{tmp_path}/saved")


def test_arrow_tokenizer_matches_column_expression(spark):
    characters = [chr(code) for code in range(0x2200)]
    texts = [None, "", " ", *(f"A{character}b {character}" for character in characters)]
    occurrences = TokenOccurrences.in_texts(pa.array(["sliced off", *texts])[1:])
    arrow_tokens = [[] for _ in texts]
    for row, token in zip(
        occurrences.rows, occurrences.distinct.take(occurrences.numbers).to_pylist()
    ):
        arrow_tokens[row].append(token)
    df = frame(spark, "number int, text string", list(enumerate(texts))).orderBy(
        "number"
    )
    assert arrow_tokens == [row[0] for row in df.select(tokens("text")).collect()]


@pytest.mark.parametrize("budget", [1 << 20, 1], ids=["broadcast", "joined"])
def test_token_encoder_sums_token_vectors(
    spark, configure, awkward_tables, tmp_path, budget
):
    configure({BROADCAST_BYTES_SETTING: budget})
    encoder = save_and_reload(
        spark, inputs.load_token_encoder(spark, awkward_tables), tmp_path
    )
    assert encoder.width == 48 and (encoder.vocabulary is None) == (budget == 1)
    np.testing.assert_allclose(
        encoded(spark, encoder),
        expected_vectors(brute_force.base_weights(awkward_tables)),
        atol=1e-12,
    )


def test_large_batch_is_fully_encoded_with_peak_memory_below_input_size():
    texts = pa.array([None, "walnut wardrobe " * 500, "wardrobe"] * 3000)
    tracemalloc.start()
    try:
        encodings = Vocabulary(pa.array(["walnut", "wardrobe"]), np.eye(2)).encode(
            texts
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert encodings.field("known_tokens").to_pylist() == [0, 1000, 1] * 3000
    assert peak_bytes < texts.nbytes


def test_hashing_encoder_sums_signed_counts(spark, tmp_path):
    digests = {
        word: hashlib.md5(word.encode()).hexdigest()
        for word in "oak table lamp zzz red vase".split()
    }
    weights = {
        word: np.eye(4)[int(digest[:8], 16) % 4] * (1 if int(digest[8], 16) < 8 else -1)
        for word, digest in digests.items()
    }
    np.testing.assert_allclose(
        encoded(spark, save_and_reload(spark, HashingEncoder(4), tmp_path)),
        expected_vectors(weights),
    )


def test_saved_sentence_model_includes_weights_and_pools_all_windows(
    spark, awkward_tables, tmp_path
):
    weights = brute_force.base_weights(awkward_tables)
    encoder = save_and_reload(
        spark,
        SentenceModelEncoder(
            spark, tiny_model.write(tmp_path / "model", weights), window=16
        ),
        tmp_path,
    )
    [saved_path] = (tmp_path / "saved").rglob("model.onnx")
    assert saved_path.read_bytes() == (tmp_path / "model" / "model.onnx").read_bytes()
    assert encoder.width == 48
    np.testing.assert_allclose(
        encoded(spark, encoder), expected_vectors(weights), atol=1e-9
    )


def test_sentence_model_fine_tuning_reduces_loss_and_matches_reference(
    spark, tables, tmp_path
):
    weights = brute_force.base_weights(tables)
    result = tuning.fine_tune_sentence_model(
        spark,
        tables,
        tiny_model.write(tmp_path / "model", weights),
        f"{tmp_path}/tuned",
    )
    losses = {row.variant: row.loss for row in result.collect()}
    pairs = brute_force.load_text_pairs(tables, weights)
    assert losses == pytest.approx(
        {
            "base": pairs.loss(),
            "tuned": pairs.loss(load_encoder(spark, f"{tmp_path}/tuned").head),
        }
    )
    assert losses["tuned"] < 0.8 * losses["base"]


def test_fine_tuning_is_independent_of_partitioning(
    spark, configure, small_tables, tmp_path
):
    model = tiny_model.write(tmp_path / "model", brute_force.base_weights(small_tables))

    def compute_losses(num_partitions: int) -> dict[str, float]:
        configure(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
            }
        )
        return dict(
            tuning.fine_tune_sentence_model(spark, small_tables, model)
            .select("variant", "loss")
            .collect()
        )

    losses = compute_losses(4)
    assert losses["tuned"] < 0.9 * losses["base"] and compute_losses(
        64
    ) == pytest.approx(losses)


def test_fine_tuning_shuffles_less_than_a_full_vector_per_pair(
    spark, configure, tmp_path
):
    weights = {
        f"w{i}": row
        for i, row in enumerate(np.random.default_rng(0).normal(size=(200, 128)))
    }
    encoder = SentenceModelEncoder(spark, tiny_model.write(tmp_path / "model", weights))
    words = spark.range(200).selectExpr("id", "concat('w', id) AS word")
    pairs = text_pairs(
        words.where("id < 40").selectExpr(
            "id AS product_id", "word AS product_name", "word AS product_description"
        ),
        words.toDF("query_id", "query"),
        spark.range(8000).selectExpr(
            "id % 200 AS query_id", "id DIV 200 AS product_id", "'Partial' AS label"
        ),
    )
    bytes_before = get_shuffle_write_bytes(spark)
    head = fine_tune(encoder, pairs).encoder.head
    assert get_shuffle_write_bytes(spark) - bytes_before < 8000 * 128 * 8 * 0.8
    configure({BROADCAST_BYTES_SETTING: 1})
    np.testing.assert_allclose(fine_tune(encoder, pairs).encoder.head, head, atol=1e-9)


def test_learning_rate_warms_up_then_decays():
    rates = [
        LearningRateSchedule(1.0, warmup_steps=4, steps=8).rate(step)
        for step in range(8)
    ]
    assert rates == [0.25, 0.5, 0.75, 1.0, 1.0, 0.75, 0.5, 0.25]
