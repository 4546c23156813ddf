"""Check models trained on relevance labels against NumPy references, using holdout queries where available."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfscout.bounded import BROADCAST_BYTES_SETTING
from shelfscout.encoders import load_encoder
from shelfscout.operators.mapped_index import load_matrix
from shelfscout.operators.pairs import JudgedPairs
from shelfscout.operators.skew import Salting
from shelfscout.plans import tuning
from shelfscout.plans.inputs_sql import split
from shelfscout.sources.ledger import CommitLog
from shelfscout.sources.metrics_log import MetricsLog
from shelfscout.sources.tables import load_published_table, table_path
from shelfscout.tuning.descent import StoppingCriteria
from shelfscout.tuning.projection import projected_loss
from shelfscout.tuning.reweighting import weights_to_factors, reweighted
from shelfscout.tuning.scales import fit_scales
from shelfscout.tuning.sentence_head import batch_gradient
from tests import awkward_catalog, brute_force
from tests.brute_force import (
    Vectors,
    validate_hits_and_get_recall,
    l2_normalize,
    vector_pairs,
)
from tests.helpers import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_sql,
    parametrize_datasets,
)


def mean_squared_error(errors) -> float:
    return float(np.mean(np.square(errors)))


@parametrize_datasets("tables", "learnable_tables")
def test_fitted_weights_match_least_squares_solution(spark, data_dir, tmp_path):
    train, _ = vector_pairs(data_dir).split()
    fitted = (
        tuning.fit_reweighting(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("dim_no")
    )
    expected_weights = np.linalg.lstsq(train.features(), train.scores)[0]
    assert fitted.dim_no.tolist() == list(range(64))
    np.testing.assert_allclose(fitted.weight, expected_weights, atol=1e-8)
    assert fitted.clamped.tolist() == (expected_weights < 0).tolist()
    assert load_published_table(spark, str(tmp_path), "fitted_weights").count() == 64


@parametrize_datasets("tables", "learnable_tables")
def test_cross_validation_matches_one_ridge_fit_per_fold(spark, data_dir):
    pairs, expected = vector_pairs(data_dir), []
    for fold in range(5):
        test, train = pairs.where(pairs.buckets(5) == fold), pairs.where(
            pairs.buckets(5) != fold
        )
        features = train.features()
        for exponent in (-6, -5, -4, -3):
            regularized_gram = features.T @ features + len(
                features
            ) * 10.0**exponent * np.eye(64)
            weights = np.linalg.solve(regularized_gram, features.T @ train.scores)
            errors = [
                mean_squared_error(subset.features() @ weights - subset.scores)
                for subset in (train, test)
            ]
            expected.append((exponent, fold, len(test.rows), *errors))
    assert_same_rows(
        collect_sorted_rows(tuning.tuning_cross_validation(spark, data_dir)), expected
    )


@parametrize_datasets("tables", "learnable_tables")
def test_cosine_scales_reduce_loss_monotonically(spark, data_dir):
    pairs = vector_pairs(data_dir)
    history = (
        tuning.fit_cosine_scales(spark, data_dir)
        .toPandas()
        .sort_values(["round_no", "dim_no"])
    )
    factors = history.factor.to_numpy().reshape(11, 64)
    losses = history.loss.to_numpy()[::64]
    assert (factors[0] == 1).all() and (factors >= 0).all()
    np.testing.assert_allclose(
        losses, [pairs.loss(np.diag(row)) for row in factors], rtol=1e-9
    )
    assert (np.diff(losses) <= 0).all()
    assert losses[-1] <= 0.85 * losses[0]


def test_fit_resumes_from_last_checkpoint(spark, awkward_tables, tmp_path):
    tuning.fit_cosine_scales(spark, awkward_tables, str(tmp_path), steps=1)
    checkpoints = CommitLog(spark, f"{tmp_path}/scales").read_all()
    resumed = tuning.fit_cosine_scales(spark, awkward_tables, str(tmp_path), steps=3)
    assert (
        len(checkpoints) == 2
        and CommitLog(spark, f"{tmp_path}/scales").read_all()[:2] == checkpoints
    )
    assert_same_rows(
        collect_sorted_rows(resumed),
        collect_sorted_rows(tuning.fit_cosine_scales(spark, awkward_tables, steps=3)),
    )


def test_fit_scales_recovers_true_factors(spark):
    rng = np.random.default_rng(0)
    true_factors = np.array([2.0, 1.0, 1.0, 0.5, 0.25, 1.5])
    queries, products = rng.normal(size=(2, 500, 6))
    scores = (
        l2_normalize(queries * true_factors) * l2_normalize(products * true_factors)
    ).sum(axis=1)
    pairs = JudgedPairs(
        frame(
            spark,
            "query_id bigint, product_id bigint, score double",
            list(zip(range(500), range(500), scores)),
        ),
        frame(spark, "query_vectors", list(enumerate(queries.tolist()))),
        frame(spark, "product_vectors", list(enumerate(products.tolist()))),
        Salting("product_id"),
    )
    factors = np.array(fit_scales(pairs, 6, 10)[-1]["factors"])
    np.testing.assert_allclose(factors / factors[1], true_factors, atol=0.02)


@parametrize_datasets("tables", "learnable_tables")
def test_tuned_cosines_outperform_baseline_on_holdout(spark, data_dir):
    _, holdout = vector_pairs(data_dir).split()
    result = tuning.tuned_pair_scores(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(result.drop("tuned_cosine")),
        list(holdout.rows.itertuples(index=False, name=None)),
    )
    scored = result.toPandas()
    assert scored.tuned_cosine.between(-1, 1).all()
    assert scored.tuned_cosine.corr(scored.score) > scored.base_cosine.corr(
        scored.score
    )
    assert (
        mean_squared_error(scored.tuned_cosine - scored.score) <= 0.9 * holdout.loss()
    )


def test_projection_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    queries, products = rng.normal(size=(2, 20, 5))
    queries[0] = 0
    block = {
        "queries": queries,
        "products": products,
        "scores": rng.random(20),
        "weights": np.arange(1.0, 21),
    }
    block |= {"query_rows": np.arange(20) % 6, "product_rows": rng.integers(0, 20, 20)}
    matrix = rng.normal(size=(5, 3))
    perturbation = 1e-6 * rng.normal(size=(5, 3))
    loss_delta = (
        projected_loss(block, matrix + perturbation)[0]
        - projected_loss(block, matrix - perturbation)[0]
    )
    assert loss_delta / 2 == pytest.approx(
        np.vdot(projected_loss(block, matrix)[1], perturbation)
    )

    vectors = np.concatenate(
        [queries[block["query_rows"]], products[block["product_rows"]]]
    )
    mean_gradient = batch_gradient(matrix, (vectors, block["scores"], block["weights"]))
    assert loss_delta / 2 == pytest.approx(
        np.vdot(mean_gradient, perturbation) * block["weights"].sum()
    )


@parametrize_datasets("tables", "learnable_tables")
def test_projection_halves_dimensions_and_reduces_loss(spark, data_dir):
    train, holdout = vector_pairs(data_dir).split()
    entries = tuning.fit_projection(spark, data_dir).toPandas()
    matrix = entries.pivot(
        index="in_dim", columns="out_dim", values="weight"
    ).to_numpy()
    assert matrix.shape == (64, 32)
    assert train.loss(matrix) <= 0.75 * train.loss()
    assert holdout.loss(matrix) <= 0.9 * holdout.loss()


def assert_exact_search_with_transform(matrix: np.ndarray, hits, data_dir: str) -> None:
    vector_sets = (
        brute_force.stored_vectors(data_dir, entity) for entity in ("query", "product")
    )
    queries, products = (
        Vectors(vectors.ids, l2_normalize(vectors.matrix @ matrix)).nonzero()
        for vectors in vector_sets
    )
    assert validate_hits_and_get_recall(hits, "query_id", queries, products) == 1


@parametrize_datasets("small_tables", "awkward_tables")
def test_projected_index_uses_saved_matrix_for_build_and_search(
    spark, data_dir, tmp_path
):
    hits = tuning.projected_search_build(spark, data_dir, str(tmp_path)).toPandas()
    matrix = load_matrix(spark, str(tmp_path), "projection")
    assert matrix.shape == (64, 32)
    assert_exact_search_with_transform(matrix, hits, data_dir)
    for entity in ("query", "product"):
        projected_vectors = (
            brute_force.stored_vectors(data_dir, entity).of(hits[f"{entity}_id"])
            @ matrix
        )
        np.testing.assert_allclose(
            np.stack(hits[f"mapped_{entity}"]), projected_vectors, atol=1e-12
        )


def test_reweighted_index_uses_saved_weights_for_build_and_search(
    spark, learnable_tables, tmp_path
):
    hits = tuning.reweighted_search_build(
        spark, learnable_tables, str(tmp_path)
    ).toPandas()
    weights = (
        load_published_table(spark, str(tmp_path), "fitted_weights")
        .toPandas()
        .sort_values("dim_no")
        .weight
    )
    assert_exact_search_with_transform(
        np.diag(np.sqrt(weights.clip(0))), hits, learnable_tables
    )


def test_stopping_criteria_trigger_on_plateau_or_max_steps():
    criteria = StoppingCriteria(most_steps=6, tolerance=0.01, patience=2)
    assert not any(
        map(
            criteria.is_due,
            ([1], [1, 1], [1, 0.2, 0.1], [1, 0.5, 0.5], [1, 0.9, 0.8, 0.7, 0.6, 0.5]),
        )
    )
    assert all(
        map(
            criteria.is_due,
            ([1, 1, 1], [1, 0.5, 0.495, 0.49], [1, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4]),
        )
    )


@pytest.mark.parametrize(
    ("data_dir", "budget"),
    [("tables", 1 << 27), ("awkward_tables", 1 << 27), ("small_tables", 1)],
    indirect=["data_dir"],
)
def test_tuned_token_vectors_reduce_loss_and_reload_as_encoder(
    spark, configure, data_dir, tmp_path, budget
):
    configure({BROADCAST_BYTES_SETTING: budget})
    base = brute_force.base_weights(data_dir)
    result = tuning.tune_token_vectors(spark, data_dir, str(tmp_path)).toPandas()
    tuned = {
        token: np.array(vector, dtype=float)
        for token, vector in zip(result.token, result.tuned_vector)
    }
    base_pairs = brute_force.load_text_pairs(data_dir, base)
    tuned_pairs = brute_force.load_text_pairs(data_dir, tuned)
    assert tuned_pairs.loss() <= 0.8 * base_pairs.loss()

    seen_tokens = {
        token
        for text in {*base_pairs.rows["query"], *base_pairs.rows.product_text}
        for token in brute_force.words(text)
    }
    assert dict(zip(result.token, result.seen)) == {
        token: token in seen_tokens for token in base
    }
    assert all((tuned[token] == base[token]).all() for token in set(base) - seen_tokens)

    encoded = load_encoder(spark, str(tmp_path)).encode(
        frame(spark, "text string", [("Oak table",)]), "text"
    )
    np.testing.assert_allclose(
        encoded.first().embedding,
        brute_force.encode(["oak table"], tuned)[0],
        atol=1e-12,
    )


@parametrize_datasets("tables", "learnable_tables")
def test_reranker_outperforms_linear_cosine_baseline(spark, data_dir):
    train, holdout = vector_pairs(data_dir).split()
    ranked = tuning.learned_reranker(spark, data_dir).toPandas()
    judgment_stats = holdout.rows.groupby(
        ["query_id", "product_id"], as_index=False
    ).score.agg(["size", "mean"])
    assert_same_rows(
        list(ranked.iloc[:, :4].itertuples(index=False)),
        list(judgment_stats.itertuples(index=False)),
    )

    ranked = ranked.sort_values(
        ["query_id", "predicted", "product_id"], ascending=[True, False, True]
    )
    assert (
        ranked["rank"].tolist() == (ranked.groupby("query_id").cumcount() + 1).tolist()
    )
    assert ranked.predicted.between(0, 1).all()

    linear_baseline = np.poly1d(np.polyfit(train.cosines(), train.scores, 1))
    predictions = holdout.rows.merge(ranked, on=["query_id", "product_id"])
    assert mean_squared_error(
        predictions.predicted - predictions.score
    ) <= 0.95 * mean_squared_error(linear_baseline(holdout.cosines()) - holdout.scores)


@pytest.mark.parametrize(
    ("job", "learned"),
    [
        (tuning.fit_reweighting, ["dim_no", "weight"]),
        (tuning.fit_projection, ["in_dim", "out_dim", "weight"]),
        (tuning.tuned_pair_scores, ["query_id", "product_id", "tuned_cosine"]),
        (tuning.learned_reranker, ["query_id", "product_id", "predicted"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_holdout_labels_do_not_leak_into_training(
    spark, awkward_tables, tmp_path, job, learned
):
    relabeled_dir = awkward_catalog.write(tmp_path)
    relabel_sql = f"SELECT * REPLACE (if({split('query_id')} = 'holdout', 'Exact', label) AS label) FROM judgments"
    pq.write_table(
        run_sql(awkward_tables, relabel_sql), table_path(relabeled_dir, "judgments")
    )
    expected = collect_sorted_rows(job(spark, awkward_tables).select(learned))
    assert expected
    assert_same_rows(
        collect_sorted_rows(job(spark, relabeled_dir).select(learned)), expected
    )


@parametrize_datasets("tables", "learnable_tables")
def test_gain_interval_matches_reference_bootstrap(spark, data_dir):
    pairs = vector_pairs(data_dir)
    weights_by_dim = dict(
        collect_sorted_rows(
            run_sql(data_dir, "SELECT dim_no, weight FROM dimension_weights")
        )
    )
    weights = np.array([weights_by_dim.get(dim_no, 1.0) for dim_no in range(64)])
    columns = np.column_stack(
        [
            np.ones(len(pairs.rows)),
            pairs.cosines(),
            pairs.cosines(np.diag(np.sqrt(weights.clip(0)))),
            pairs.scores,
        ]
    )
    groups = list(pairs.rows.groupby("query_id").indices.values())
    query_moments = np.stack(
        [columns[indices].T @ columns[indices] for indices in groups]
    )

    def compute_gain(query_counts: np.ndarray) -> float:
        moments = np.tensordot(query_counts, query_moments, 1)
        covariance = (
            moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
        )
        base_corr, tuned_corr, _ = covariance[2] / np.sqrt(
            np.diag(covariance) * covariance[2, 2]
        )
        return tuned_corr - base_corr

    resamples = np.random.default_rng(0).multinomial(
        len(groups), np.full(len(groups), 1 / len(groups)), 20_000
    )
    low, high = np.percentile(list(map(compute_gain, resamples)), [2.5, 97.5])
    result = tuning.tuning_gain_interval(spark, data_dir).first()
    assert result.queries == len(groups)
    assert result.gain == pytest.approx(compute_gain(np.ones(len(groups))))
    assert [result.gain_low, result.gain_high] == pytest.approx(
        [low, high], abs=(high - low) / 10
    )


def test_negative_weights_are_clamped_and_logged(spark, caplog):
    with caplog.at_level(logging.WARNING):
        factors = weights_to_factors(
            frame(spark, "dimension_weights", [(0, -1.0), (1, 4.0), (7, -9.0)]), width=3
        )
    assert factors.tolist() == [0, 2, 1]
    assert "1 of 3 dimension weights are negative" in caplog.text

    vectors = frame(spark, "product_vectors", [(1, [5, 2, 3]), (2, [1, 0, 0])])
    for scale in (1, 7):
        assert_same_rows(
            collect_sorted_rows(reweighted(vectors, scale * factors)),
            [(1, [0.0, 0.8, 0.6]), (2, [0.0, 0.0, 0.0])],
        )


def test_compare_variants_logs_metrics_for_both_variants(
    spark, awkward_tables, tmp_path
):
    tuning.compare_variants(spark, awkward_tables, str(tmp_path))
    metrics = (
        MetricsLog(spark, f"{tmp_path}/metrics")
        .read()
        .select("variant", "split", "metric")
    )
    assert len(set(collect_sorted_rows(metrics))) == metrics.count() == 8
