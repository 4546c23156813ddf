"""Tests for the quality classifier: FTRL updates, scoring and accuracy on held-out documents."""

from __future__ import annotations

import math
import random
import shutil
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscout.llm import jobs
from shelfscout.llm.quality import Features, Ftrl, QualityModel
from shelfscout.sources.tables import table_path
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_labelled_texts(count: int) -> list[tuple[str, int]]:
    """Generate synthetic (text, label) pairs whose classes differ only in the order of the last two words."""
    rng = random.Random(0)
    return [
        (" ".join([*generate_words(rng, 12), ("buy now", "now buy")[i % 2]]), i % 2)
        for i in range(count)
    ]


def test_ftrl_updates_match_published_algorithm():
    texts, labels = zip(*generate_labelled_texts(30))
    features = Features.of(pa.array(texts), 8)
    learner = Ftrl(rate=0.5, smoothing=1, l1=0.1, l2=0.2)
    state = np.zeros((2, 257))
    z = defaultdict(float)
    n = defaultdict(float)
    learner.learn(state, features, labels)

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.1
            else -(z[i] - math.copysign(0.1, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        )

    for (columns, values), label in zip(features.rows(), labels):
        x = dict(zip(columns.tolist(), values.tolist())) | {256: 1}
        p = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x)))
        for i in x:
            g = (p - label) * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += g * g
    np.testing.assert_allclose(
        learner.weights(state), list(map(compute_weight, range(257))), atol=1e-6
    )


def test_score_uses_full_text_and_is_independent_of_batch():
    model = QualityModel(np.random.default_rng(0).normal(0, 0.3, 1025))
    texts = pa.array(EDGE_CASE_TEXTS)
    scores = model.scores(texts)
    assert scores.tolist() == [
        model.scores(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert scores[:3] == pytest.approx([1 / (1 + math.exp(-model.weights[-1]))] * 3)
    assert model.scores(pa.array([EDGE_CASE_TEXTS[-1] + " end"]))[0] != scores[-1]


def test_distributed_training_is_deterministic_and_learns_bigrams(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(3000))
    docs = frame(
        spark, DOCS_SCHEMA, [*enumerate(texts), (None, None), (-1, None)]
    ).withColumn("label", F.lit("clash"))
    train_labels = frame(
        spark,
        LABELS_SCHEMA,
        [
            *enumerate(labels[:2600]),
            (0, 0),
            (1, None),
            (2, 7),
            (None, 1),
            (-1, 0),
            (-2, 1),
        ],
    )
    model = QualityModel.train(
        docs, train_labels, most_examples=2500, epochs=2, bits=16
    )
    retrained_model = QualityModel.train(
        docs.repartition(5),
        train_labels.repartition(3),
        most_examples=2500,
        epochs=2,
        bits=16,
    )
    assert (model.weights == retrained_model.weights).all()

    model.save(spark, f"{tmp_path}/quality.npy")
    accepted_docs = QualityModel.load(spark, f"{tmp_path}/quality.npy").accepted(
        docs.where("doc_id >= 2600")
    )
    assert collect_sorted_rows(accepted_docs) == [
        (doc_id, texts[doc_id], "clash") for doc_id in range(2601, 3000, 2)
    ]


def test_empty_training_set_scores_every_text_one_half(spark):
    model = QualityModel.train(
        frame(spark, DOCS_SCHEMA, []), frame(spark, LABELS_SCHEMA, [])
    )
    assert model.scores(pa.array(EDGE_CASE_TEXTS)).tolist() == [0.5] * len(
        EDGE_CASE_TEXTS
    )
    assert model.accepted(frame(spark, DOCS_SCHEMA, [])).collect() == []


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, tables, tmp_path):
    scored = jobs.quality_scores(spark, tables)
    labels = pd.read_parquet(table_path(tables, "labels"))
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    predictions = labels.merge(scored.toPandas(), on="doc_id", how="left")
    assert (predictions.held_out == is_held_out).all()
    assert (predictions.predicted == predictions.quality)[is_held_out].mean() >= 0.97

    shutil.copy(table_path(tables, "documents"), tmp_path)
    labels.assign(quality=labels.quality ^ is_held_out.astype("int32")).to_parquet(
        table_path(str(tmp_path), "labels")
    )
    assert collect_sorted_rows(
        jobs.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored)
