"""Tests that source mixing respects targets and epoch caps, is deterministic per seed and uses no Python UDFs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfscout.bounded import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from shelfscout.llm.mixing import Mix, assign_round_robin_weights, water_fill
from tests.helpers import frame, get_physical_plan, collect_sorted_rows

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(0)
    sources = ["web"] * 2000 + ["Books"] * 30 + ["éditions"] * 200 + [None] * 400
    rows = [
        (doc_id, source, rng.randrange(200)) for doc_id, source in enumerate(sources)
    ]
    return frame(
        spark,
        SIZES_SCHEMA,
        [*rows, (-1, "empty", 0), (-2, "empty", None), (None, "web", 5)],
    ).repartition(3)


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0, [0, 0, 0, 0]),
        (40, [20, 8, 8, 4]),
        (300, [30, 90, 120, 60]),
        (10**6, [30, 90, 3000, 3000]),
    ],
    ids=["nothing", "none clamped", "one excess clamps another", "beyond all caps"],
)
def test_water_fill_computes_expected_targets(spark, budget, targets):
    rows = [
        (1, 10, 5.0),
        (2, 30, 2.0),
        (3, 1000, 2.0),
        (4, 1000, 1.0),
        (5, 0, 9.0),
        (6, 50, 0.0),
    ]
    allocations = water_fill(
        frame(spark, "source int, source_size bigint, weight double", rows), budget
    )
    assert [row[-1] for row in collect_sorted_rows(allocations)] == pytest.approx(
        [*targets, 0, 0]
    )


def test_each_source_is_within_half_a_document_of_target_size(sizes):
    weights = assign_round_robin_weights(sizes, (5, 2, 1))
    assert dict(collect_sorted_rows(weights)) == {
        "Books": 5,
        "empty": 2,
        "web": 1,
        "éditions": 5,
        None: 2,
    }
    mix = Mix.plan(sizes, weights)
    docs = sizes.withColumns({"draw": F.lit("clash"), "copies": F.lit("clash")})
    copy_counts = mix.with_copies(docs).toPandas().fillna({"size": 0, "doc_id": -9})
    assert copy_counts.groupby(
        "source", dropna=False
    ).target.first().sum() == pytest.approx(copy_counts["size"].sum())
    for _, group in copy_counts.groupby("source", dropna=False):
        assert (
            abs(group["size"] @ group.copies - group.target.iloc[0])
            <= group["size"].max() / 2
        )
        assert group.copies.max() <= min(group.copies.min() + 1, 3)
    assert set(copy_counts.copies[copy_counts.source == "Books"]) == {3}

    mixed = mix.apply(docs)
    assert mixed.dtypes == docs.dtypes
    assert Counter(mixed.toPandas().doc_id.fillna(-9)) == +Counter(
        dict(zip(copy_counts.doc_id, copy_counts.copies))
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed))


def test_sources_meet_targets_despite_oversized_documents(spark):
    doc_sizes = [50_000] * 5 + [10] * 60 + [0, None]
    rows = [
        (100 * source + i, str(source), size)
        for source in range(20)
        for i, size in enumerate(doc_sizes)
    ]
    docs = frame(spark, SIZES_SCHEMA, rows)
    mixed = Mix.plan(
        docs, assign_round_robin_weights(docs, [1]), budget=20 * 100
    ).apply(docs)
    assert mixed.toPandas().groupby("source")["size"].sum().tolist() == [100] * 20


@pytest.mark.parametrize(("budget", "taken"), [(99, [100]), (45, [40]), (15, [])])
def test_partial_epoch_exceeds_target_only_if_it_reduces_error(spark, budget, taken):
    first_id, second_id = (
        spark.range(2)
        .orderBy(F.xxhash64(F.lit(0), F.col("id").cast("string")))
        .toPandas()
        .id
    )
    docs = frame(spark, SIZES_SCHEMA, [(first_id, "a", 100), (second_id, "a", 40)])
    mixed = Mix.plan(docs, frame(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), budget).apply(
        docs
    )
    assert [size for _, _, size in collect_sorted_rows(mixed)] == taken


def test_sampling_is_deterministic_per_seed(spark, configure, sizes):
    weights = frame(
        spark,
        WEIGHTS_SCHEMA,
        [("web", 1.0), ("web", 1.0), (None, 1.0), ("Books", None), ("unknown", 4.0)],
    )

    def sample_rows(docs, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            Mix.plan(docs, weights, 90_000, seed=seed).apply(docs)
        )

    baseline = sample_rows(sizes, 0)
    assert {source for _, source, _ in baseline} == {"web", None}
    assert sum(
        size for _, source, size in baseline if source == "web"
    ) == pytest.approx(60_000, abs=100)
    assert sample_rows(sizes, 1) != baseline
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            BROADCAST_BYTES_SETTING: 1,
            HOT_KEY_ROWS_SETTING: 300,
        }
    )
    assert sample_rows(sizes.repartition(2), 0) == baseline


def test_duplicate_rows_are_sampled_together_and_empty_plan_selects_no_rows(spark):
    duplicates = frame(spark, SIZES_SCHEMA, [(1, "a", 10)] * 2)
    empty = frame(spark, SIZES_SCHEMA, [])
    assert (
        Mix.plan(duplicates, frame(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), budget=35)
        .apply(duplicates)
        .count()
        == 4
    )
    assert (
        Mix.plan(empty, assign_round_robin_weights(empty, [1]))
        .apply(duplicates)
        .collect()
        == []
    )
