"""Tests for evaluations that need more than a direct comparison with reference SQL."""

from __future__ import annotations

import pytest

from shelfscout.functions.grades import GRADE_SCORES
from shelfscout.operators.evaluation import rank_agreement
from shelfscout.plans import evaluation
from shelfscout.plans.evaluation_sql import VECTOR_METRICS
from shelfscout.sources.metrics_log import MetricsLog
from tests.brute_force import vector_pairs
from tests.helpers import (
    assert_same_result,
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_sql,
    parametrize_datasets,
)


def test_each_evaluation_is_logged_as_a_new_run(
    spark, awkward_tables, small_tables, tmp_path
):
    run_ids = []
    for data_dir in (awkward_tables, small_tables):
        run_metrics = evaluation.evaluate_vectors(spark, data_dir, str(tmp_path))
        assert_same_result(
            run_metrics.drop("run_id"), run_sql(data_dir, VECTOR_METRICS)
        )
        run_ids += collect_sorted_rows(run_metrics.select("run_id"))
    all_metrics = (
        MetricsLog(spark, f"{tmp_path}/metrics").read().where("logged_at IS NOT NULL")
    )
    assert len(set(run_ids)) == 2
    assert collect_sorted_rows(all_metrics.select("run_id")) == sorted(run_ids)


@parametrize_datasets("tables", "awkward_tables")
def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    pairs = vector_pairs(data_dir).rows
    quantiles = collect_sorted_rows(
        evaluation.cosine_quantiles_by_grade(spark, data_dir)
    )
    assert [row[:2] for row in quantiles] == [
        (grade, pct) for grade in sorted(GRADE_SCORES) for pct in (5, 25, 50, 75, 95)
    ]
    for grade, pct, count, quantile in quantiles:
        cosines = pairs.cosine[pairs.score == GRADE_SCORES[grade]]
        assert count == len(cosines)
        assert 100 * (cosines < quantile - 1e-9).mean() <= pct + 0.5
        assert 100 * (cosines <= quantile + 1e-9).mean() >= pct - 0.5


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], (0, 0, None, None)),
        ([(0.1, 1.0, 2), (0.9, 1.0, 1)], (3, 3, None, None)),
        ([(0.5, 1.0, 2), (0.5 + 1e-12, 0.0, 1)], (3, 2, None, 0.5)),
        (
            [(-0.5, 0.0, 3_000_000_000), (0.5, 0.75, 4_000_000_000)],
            (7_000_000_000, 4_000_000_000, 1.0, 1.0),
        ),
    ],
    ids=["no pairs", "one grade", "one cosine", "billions of pairs"],
)
def test_rank_agreement_edge_cases(spark, pairs, expected):
    weighted_df = frame(spark, "cosine double, score double, weight bigint", pairs)
    assert_same_rows(
        collect_sorted_rows(rank_agreement(weighted_df, "weight")), [expected]
    )
