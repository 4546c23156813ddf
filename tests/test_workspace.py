"""Test that intermediate data is written to the shared directory and that jobs handle empty tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shelfscout.plans import approximate, catalog, evaluation, search, streams, tuning
from shelfscout.workspace import materialize, resolve_output_dir, get_shared_dir
from tests import awkward_catalog


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal mock of a cluster session that records `setCheckpointDir` arguments in `given`."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context, given=checkpoint_dirs)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert resolve_output_dir(session, None).startswith("hdfs:///shared/")
    assert session.given == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (approximate.knn_cells_approx, 0),
        (approximate.knn_compressed_approx, 0),
        (approximate.similar_products, 0),
        (catalog.training_batches, 0),
        (evaluation.cutoff_curve, 19),
        (evaluation.evaluate_vectors, 2),
        (search.search_radius, 0),
        (streams.stream_label_ingest, 0),
        (tuning.fit_projection, 2048),
        (tuning.learned_reranker, 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_handle_empty_catalog(spark, tmp_path, job, rows):
    data_dir = awkward_catalog.write(
        tmp_path, empty=("products", "judgments", "product_vectors", "feed_lines")
    )
    assert len(job(spark, data_dir).collect()) == rows
