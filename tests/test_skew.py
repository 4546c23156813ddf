"""Test that hot keys are spread across tasks and that results do not depend on salting or broadcasting."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscout.bounded import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    TASK_BYTES_SETTING,
    store_and_weigh,
)
from shelfscout.operators import pairs
from shelfscout.operators.skew import Salting, fetch_details, lookup_join
from shelfscout.plans import (
    catalog,
    catalog_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    search,
    search_sql,
)
from tests.helpers import (
    assert_same_result,
    get_final_plan,
    frame,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def sides(spark, configure):
    """Return skewed join inputs: key 0 is a third of the left, key 1 a third of the right, key 2 frequent in both."""
    configure(
        {
            HOT_KEY_ROWS_SETTING: 50,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key_template = "CASE WHEN id % 3 = 0 THEN {} WHEN id % 50 = 1 THEN 2 WHEN id % 50 != 2 THEN id END AS key"
    left = spark.range(0, 6000, 1, 4).selectExpr(
        key_template.format("if(id = 0, 1, 0)"), "id AS left_no"
    )
    right = spark.range(0, 6000, 1, 4).selectExpr(
        key_template.format("if(id = 0, 0, 1)"), "id AS right_no"
    )
    return left, right


def test_salted_join_matches_unsalted_join(sides):
    assert collect_sorted_rows(
        Salting.measure("key", *sides).join(*sides)
    ) == collect_sorted_rows(sides[0].join(sides[1], "key"))


def test_salted_join_spreads_hot_keys_across_partitions(sides):
    joined = (
        Salting.measure("key", *sides)
        .join(*sides)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    for key in (0, 1):
        assert joined.task[joined.key == key].value_counts(normalize=True).max() < 0.3


def test_salted_join_matches_int_and_bigint_keys(sides):
    left = sides[0]
    right = sides[1].withColumn("key", F.col("key").cast("int"))
    assert (
        Salting.measure("key", left).join(left, right).count()
        == left.join(right, "key").count()
    )


@pytest.mark.parametrize("join", [lookup_join, fetch_details])
@pytest.mark.parametrize(
    "budget", [1 << 20, 1000], ids=["within the budget", "beyond it"]
)
def test_join_broadcasts_only_within_budget(spark, configure, join, budget):
    configure(
        {BROADCAST_BYTES_SETTING: budget, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    joined = join(spark.range(100), spark.range(50, 200), "id")
    assert ("BroadcastHashJoin" in get_final_plan(joined)) == (budget > 1000)
    assert joined.count() == 50


@pytest.mark.parametrize(
    "value",
    [
        "repeat('oak', n)",
        "array_repeat(1D, n)",
        "array_repeat('oak', n)",
        "struct(array_repeat(1, n) AS x)",
    ],
)
def test_single_large_row_exceeds_broadcast_budget(spark, configure, value):
    configure({BROADCAST_BYTES_SETTING: 1000})
    dfs = (
        frame(spark, "n int", [(length,), (None,)]).selectExpr(f"{value} AS value")
        for length in (1, 500)
    )
    assert [is_small for _, is_small in map(store_and_weigh, dfs)] == [True, False]


def test_judgments_per_product_are_split_into_bounded_lists(spark, monkeypatch):
    monkeypatch.setattr(pairs, "LIST_ROWS", 100)
    judgments = spark.range(950).selectExpr(
        "1L AS query_id", "7L AS product_id", "'Exact' AS label"
    )
    vector_dfs = frame(spark, "query_vectors", [(1, [1, 0])]), frame(
        spark, "product_vectors", [(7, [1, 1])]
    )
    result = pairs.vector_pairs(judgments, *vector_dfs, width=2).with_columns(
        lambda batch: {
            "list_length": np.bincount(batch.product_rows)[batch.product_rows]
        },
        "list_length bigint",
    )
    assert collect_sorted_rows(result.groupBy("list_length").count()) == [
        (50, 50),
        (100, 900),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (catalog.search_frame, catalog_sql.SEARCH_FRAME),
        (encoding.pair_similarities, encoding_sql.PAIR_SIMILARITIES),
        (evaluation.encoder_comparison, evaluation_sql.ENCODER_COMPARISON),
        (evaluation.judged_average_precision, evaluation_sql.JUDGED_AVERAGE_PRECISION),
        (search.batch_search, search_sql.BATCH_SEARCH),
        (search.search_hashed_text, search_sql.SEARCH_HASHED_TEXT),
        (search.search_within_class, search_sql.SEARCH_WITHIN_CLASS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_reference_sql_with_tiny_budgets(
    spark, configure, awkward_tables, job, sql
):
    budgets = {
        BROADCAST_BYTES_SETTING: 1,
        TASK_BYTES_SETTING: 20_000,
        HOT_KEY_ROWS_SETTING: 5,
    }
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    configure(budgets | partition_conf | {"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_result(job(spark, awkward_tables), run_sql(awkward_tables, sql))
