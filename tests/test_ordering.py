"""Tests for row numbers, running totals and batches computed over range partitions."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from shelfscout.bounded import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from shelfscout.operators import ordering
from shelfscout.operators.batching import shuffled_pair_batches
from shelfscout.operators.catalog import graded_rows
from shelfscout.operators.ordering import (
    number_sorted_rows,
    repeat_rows,
    running_total,
    sort_into_slices,
    with_row_number,
)
from shelfscout.operators.pairs import text_pairs
from shelfscout.operators.ranking import average_precision
from shelfscout.plans import catalog, inputs
from shelfscout.workspace import materialize
from tests.brute_force import graded_texts
from tests.helpers import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    parametrize_datasets,
    get_shuffle_write_bytes,
)


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_skewed_key_with_ties_is_split_across_partitions_and_summed_in_order(
    spark, many_slices
):
    rng = random.Random(0)
    rows = sorted(
        (rng.choice("aaaabc"), rng.choice([0, 0, 0, 1, 2]), row_id, rng.randrange(4))
        for row_id in range(2000)
    )
    partitioned_df = sort_into_slices(
        frame(spark, "key string, value int, id int, amount int", rows[::-1]),
        "key",
        "value",
        "id",
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(partitioned_df.groupBy("slice").count())
        )
        < 400
    )

    expected = []
    for _, group in itertools.groupby(rows, lambda row: row[0]):
        group_rows = list(group)
        totals = list(itertools.accumulate(row[3] for row in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    totals_df = running_total(
        partitioned_df, ["value", "id"], F.col("amount"), "so_far", ["key"]
    )
    assert (
        collect_sorted_rows(
            totals_df.select("key", "value", "id", "amount", "so_far", "so_far_total")
        )
        == expected
    )

    numbered_df = number_sorted_rows(
        partitioned_df.where("amount > 1"), "place", ["key"]
    )
    groups = [[row[2] for row in rows if row[0] == key and row[3] > 1] for key in "abc"]
    expected_ranks = [
        (row_id, rank, len(group))
        for group in groups
        for rank, row_id in enumerate(group, start=1)
    ]
    assert collect_sorted_rows(
        numbered_df.select("id", "place", "place_total")
    ) == sorted(expected_ranks)


def test_ranks_are_independent_of_row_order_after_join(
    spark, configure, many_slices, monkeypatch
):
    configure({BROADCAST_BYTES_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": -1})
    original_join = ordering._continued_over_slices

    def join_and_reorder(*args):
        df = original_join(*args)
        return materialize(df.sortWithinPartitions(F.hash(*df.columns)))

    monkeypatch.setattr(ordering, "_continued_over_slices", join_and_reorder)
    rng = random.Random(0)
    rows = [
        (
            rng.choice([1, 1, 2, 3]),
            product_id,
            rng.randrange(50) / 50,
            rng.choice([0.0, 1.0]),
        )
        for product_id in range(3000)
    ]
    labeled_df = frame(
        spark, "query_id int, product_id int, cosine double, score double", rows
    )
    expected = []
    expected_ranks = []
    for query_id in (1, 2, 3):
        ranked_rows = sorted(
            (row for row in rows if row[0] == query_id),
            key=lambda row: (-row[2], row[1]),
        )
        relevant_ranks = [rank for rank, row in enumerate(ranked_rows, 1) if row[3]]
        avg_precision = statistics.mean(
            hit_count / rank for hit_count, rank in enumerate(relevant_ranks, 1)
        )
        r_precision = statistics.fmean(
            rank <= len(relevant_ranks) for rank in relevant_ranks
        )
        expected.append(
            (
                query_id,
                len(ranked_rows),
                len(relevant_ranks),
                avg_precision,
                r_precision,
            )
        )
        expected_ranks += [(row[1], rank) for rank, row in enumerate(ranked_rows, 1)]
    assert_same_rows(collect_sorted_rows(average_precision(labeled_df)), expected)
    numbered_df = with_row_number(
        labeled_df, [F.desc("cosine"), "product_id"], "place", ["query_id"]
    )
    assert collect_sorted_rows(numbered_df.select("product_id", "place")) == sorted(
        expected_ranks
    )


def test_assigns_global_row_numbers(spark, many_slices):
    numbered_df = with_row_number(spark.range(1000), [F.desc("id")], "place")
    assert collect_sorted_rows(numbered_df) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]
    assert with_row_number(spark.range(0), ["id"], "place").count() == 0


def test_repeated_rows_are_numbered_consecutively_across_chunks(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 3})
    repeated_df = repeat_rows(
        frame(spark, "text string, times bigint", [("a", 7), (None, 3), ("b", 1)]),
        "times",
        "copy",
    )
    assert collect_sorted_rows(repeated_df) == [
        *(("a", n) for n in range(7)),
        ("b", 0),
        *((None, n) for n in range(3)),
    ]


@parametrize_datasets("tables", "awkward_tables")
def test_training_batches_contain_all_pairs_in_random_order(spark, data_dir):
    pairs = graded_texts(data_dir)
    batches = catalog.training_batches(spark, data_dir).toPandas()
    assert sorted(
        zip(
            batches.query_id,
            batches.product_id,
            map(tuple, batches.texts),
            batches.label,
        )
    ) == sorted(
        zip(
            pairs.query_id,
            pairs.product_id,
            zip(pairs["query"], pairs.product_text),
            pairs.score,
        )
    )
    assert sorted(batches.batch_no) == [
        position // 16 for position in range(len(pairs))
    ]
    assert (
        batches[["query_id", "product_id", "label"]]
        .astype(float)
        .corrwith(batches.batch_no)
        .abs()
        < 0.15
    ).all()


def test_batch_assignment_depends_on_seed_not_partitioning(spark, small_tables):
    tables = inputs.load_graded_tables(spark, small_tables)
    pairs = text_pairs(*tables)
    repartitioned_pairs = text_pairs(*(table.repartition(3) for table in tables))
    baseline = collect_sorted_rows(shuffled_pair_batches(pairs, seed=1))
    assert (
        collect_sorted_rows(shuffled_pair_batches(repartitioned_pairs, seed=1))
        == baseline
    )
    assert collect_sorted_rows(shuffled_pair_batches(pairs, seed=2)) != baseline


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_BYTES_SETTING: 1}, {HOT_KEY_ROWS_SETTING: 3}],
    ids=["plain", "queries beyond the budget", "hot keys"],
)
def test_edge_case_and_duplicate_pairs_are_batched_by_content_hash(
    spark, configure, settings
):
    configure(settings | {"spark.sql.autoBroadcastJoinThreshold": -1})
    product_rows = [
        (1, "n", "oak"),
        (1, "m", "oak"),
        (1, "pine", None),
        (2, None, ""),
        (3, None, None),
        (None, "n", "elm"),
    ]
    query_rows = [
        (1, "desk"),
        (1, "desk"),
        (1, "table"),
        (2, ""),
        (3, None),
        (None, "rug"),
    ]
    judgment_rows = [
        *itertools.product(
            [1, 2, 3, 4, None], [1, 2, 3, 4, None], ["Exact", "exact", "Partial", None]
        )
    ]
    products = frame(
        spark,
        "product_id bigint, product_name string, product_description string",
        product_rows,
    )
    queries = frame(spark, "query_id bigint, query string", query_rows)
    judgments = frame(
        spark, "query_id bigint, product_id bigint, label string", judgment_rows
    )

    content_key = (
        "xxhash64(product_id, product_text), product_id, query_id, query, score"
    )
    expected = (
        graded_rows(products, queries, judgments)
        .dropna(subset=["query", "product_text"])
        .withColumn(
            "copy",
            F.expr(
                f"row_number() OVER (PARTITION BY {content_key} ORDER BY score) - 1L"
            ),
        )
        .withColumn(
            "batch_no",
            F.expr(
                f"(row_number() OVER (ORDER BY xxhash64(7, {content_key}, copy)) - 1) DIV 3"
            ),
        )
        .drop("product_name", "copy")
    )
    actual = collect_sorted_rows(
        shuffled_pair_batches(
            text_pairs(products, queries, judgments), batch_size=3, seed=7
        )
    )
    assert len(actual) == 64 and actual == collect_sorted_rows(expected)
    assert (
        collect_sorted_rows(
            shuffled_pair_batches(
                text_pairs(products, queries, judgments.where("query_id = 4"))
            )
        )
        == []
    )


def test_query_text_is_not_shuffled_per_pair_for_small_query_set(spark):
    products = spark.range(50).selectExpr(
        "id product_id", "'name' product_name", "string(id) product_description"
    )
    judgments = spark.range(20_000).selectExpr(
        "id % 400 query_id", "id DIV 400 product_id", "'Exact' label"
    )

    def measure_shuffle_bytes(num_words: int) -> int:
        query_expr = f"array_join(transform(sequence(1, {num_words}), word -> md5(concat(id, '/', word))), ' ') query"
        pairs = text_pairs(
            products, spark.range(400).selectExpr("id query_id", query_expr), judgments
        )
        bytes_before = get_shuffle_write_bytes(spark)
        assert len(collect_sorted_rows(shuffled_pair_batches(pairs))) == 20_000
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(num_words=10) < 1.5 * measure_shuffle_bytes(
        num_words=1
    )
