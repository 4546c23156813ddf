"""Tests for production models: updates, approximate serving, the release gate, rollback and compaction."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscout import cli
from shelfscout.encoders import HashingEncoder
from shelfscout.model import APPROXIMATE
from shelfscout.operators.history import listing_history
from shelfscout.operators.indexing import compact_index, merge_updates
from shelfscout.plans import serving
from shelfscout.plans.indexing_sql import INDEX_UPSERT
from shelfscout.releases import Releases
from shelfscout.sources.index import EmptyBuildError, VectorIndex
from tests import brute_force
from tests.brute_force import (
    Vectors,
    validate_hits_and_get_recall,
    kth_distances,
    squared_distances,
)
from tests.helpers import frame, collect_sorted_rows, run_sql, parametrize_datasets
from tests.test_index import read_indexed_texts, updates

DOCUMENTS_SCHEMA = "product_id bigint, product_name string, product_text string"


@pytest.fixture
def releases(spark, tmp_path) -> Releases:
    rows = [
        (product_id, None, text)
        for product_id, text in enumerate(
            ["oak table", "red lamp", "wool rug", *"abcdefg"]
        )
    ]
    releases = Releases(spark, str(tmp_path))
    releases.release(frame(spark, DOCUMENTS_SCHEMA, rows), HashingEncoder(64))
    return releases


def get_version_stages(releases: Releases) -> list[str]:
    return [version.stage for version in releases.registry.versions()]


def get_top_hits(spark, model, *queries: str, **options) -> list[tuple]:
    hits = model.search(
        frame(spark, "query string", list(zip(queries))), k=1, **options
    )
    return collect_sorted_rows(hits.where("score < 1").select("query", "product_id"))


def test_update_applies_to_both_indexes_of_new_version_and_rollback_reverts_it(
    spark, releases
):
    with pytest.raises(LookupError, match="no current cells"):
        get_top_hits(spark, releases.load(), "lamp", mode=APPROXIMATE)
    releases.load().build_cells()
    releases.update_production(updates(spark, (1, 0, 1, "glass vase"), (2, 1, 1, None)))
    releases.load().update(
        updates(
            spark, (3, 77, 1, "oak table"), (0, 1, 1, "older than the withdrawal, lamp")
        )
    )
    assert get_version_stages(releases) == ["Archived", "Production"]

    size_before, size_after = compact_index(releases.load().index)
    assert size_before > size_after and compact_index(releases.load().index) == (
        size_after,
        size_after,
    )
    for mode in ("exact", APPROXIMATE):
        assert get_top_hits(
            spark, releases.load(), "lamp", "table", "vase", mode=mode
        ) == [("table", 77), ("vase", 0)]

    for _ in range(2):
        releases.registry.promote(1)
    assert get_version_stages(releases) == ["Production", "Archived"]
    assert get_top_hits(
        spark, releases.load(), "lamp", "table", "vase", mode=APPROXIMATE
    ) == [("lamp", 1), ("table", 0)]


def test_update_writes_only_changed_products_to_new_version(spark, releases):
    releases.update_production(updates(spark, (1, 0, 1, "glass vase")))
    old_index = releases.load(1).index
    new_index = releases.load(2).index
    new_files = set(new_index.stored_rows().inputFiles()) - set(
        old_index.stored_rows().inputFiles()
    )
    assert collect_sorted_rows(spark.read.parquet(*new_files).select("product_id")) == [
        (0,)
    ]
    assert read_indexed_texts(new_index) == [
        (0, "glass vase"),
        *read_indexed_texts(old_index)[1:],
    ]


def test_versions_stay_isolated_across_edge_case_updates_and_compactions(
    spark, releases
):
    original_texts = read_indexed_texts(releases.load().index)
    releases.update_production(
        updates(
            spark, (1, 0, 5, ""), (1, 0, 5, ""), (2, 1, 5, None), (3, None, 5, "no id")
        )
    )
    releases.update_production(updates(spark))
    releases.update_production(
        updates(spark, (4, 1, 2, "older than the withdrawal"), (5, 0, 6, "glass vase"))
    )
    releases.load(1).update(updates(spark, (6, 9, 1, None)))
    v2_texts = [(0, ""), *original_texts[2:]]
    v4_texts = [(0, "glass vase"), *original_texts[2:]]
    indexes = [releases.load(version).index for version in (1, 2, 3, 4)]
    assert [read_indexed_texts(index) for index in indexes] == [
        original_texts[:-1],
        v2_texts,
        v2_texts,
        v4_texts,
    ]
    for index in indexes[1::2]:
        compact_index(index)
    assert [read_indexed_texts(index) for index in indexes] == [
        original_texts[:-1],
        v2_texts,
        v2_texts,
        v4_texts,
    ]


def test_copy_from_rejects_empty_index(spark, releases, tmp_path):
    with pytest.raises(EmptyBuildError):
        releases.load().index.copy_from(VectorIndex(spark, f"{tmp_path}/empty"))


def test_products_table_is_read_once_for_both_encoders(
    spark, awkward_tables, monkeypatch
):
    original_release = Releases.release
    reads_products = []

    def release_spy(self, documents, encoder):
        reads_products.append(
            any("products.parquet" in path for path in documents.inputFiles())
        )
        return original_release(self, documents, encoder)

    monkeypatch.setattr(Releases, "release", release_spy)
    serving.production_model_update(spark, awkward_tables)
    assert reads_products == [True, False]


def test_approximate_search_rejects_stale_cells(spark, releases):
    model = releases.load()
    model.build_cells()
    merge_updates(model.index, updates(spark, (1, 1, 1, None)), model.encoder)
    with pytest.raises(LookupError, match="no current cells"):
        get_top_hits(spark, model, "lamp", mode=APPROXIMATE)


def test_promote_rejects_unknown_or_incomplete_version(spark, releases):
    releases.release(frame(spark, DOCUMENTS_SCHEMA, []), HashingEncoder(8))
    with pytest.raises(ValueError, match="not complete"):
        releases.registry.promote(2)
    with pytest.raises(LookupError, match="version 3"):
        releases.registry.promote(3)
    assert get_version_stages(releases) == ["Production", "None"]


def test_cli_updates_and_serves_production_model(spark, releases, tmp_path):
    updates(spark, (1, 9, 1, "brass hook")).write.parquet(f"{tmp_path}/updates")
    for command in (["cells"], ["update", f"{tmp_path}/updates"], ["compact"]):
        cli.main([*command, str(tmp_path)])
    cli.main(
        [
            "search",
            str(tmp_path),
            "--query=hook",
            "-k1",
            f"--mode={APPROXIMATE}",
            f"--save={tmp_path}/hits",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/hits").first().product_description
        == "brass hook"
    )


@parametrize_datasets("tables", "awkward_tables")
def test_served_search_has_high_recall_including_updated_products(spark, data_dir):
    current_products = (
        run_sql(data_dir, INDEX_UPSERT).to_pandas().set_index("product_id")
    )
    vectors = brute_force.encode(
        current_products.product_text, brute_force.base_weights(data_dir)
    )
    documents = Vectors(current_products.index.to_numpy(), vectors).nonzero()
    requests = brute_force.encode_requests(data_dir).nonzero()
    hits = (
        serving.served_index_search(spark, data_dir)
        .toPandas()
        .rename(columns={"score": "distance"})
    )
    assert validate_hits_and_get_recall(hits, "request_id", requests, documents) >= 0.9
    assert (
        hits.product_description.tolist()
        == current_products.product_text[hits.product_id].tolist()
    )
    assert len(documents.ids) < 1000 or hits.candidates.mean() <= len(documents.ids) / 3

    query_vectors = requests.of(hits.request_id)
    updated_vectors = documents.matrix[
        current_products.update_id[documents.ids].notna()
    ]
    top5_threshold = kth_distances(query_vectors, documents.matrix, 5) + 1e-9
    is_in_top5 = (
        squared_distances(query_vectors, documents.of(hits.product_id))
        <= top5_threshold
    )
    assert (
        is_in_top5[
            kth_distances(query_vectors, updated_vectors, 1) <= top5_threshold
        ].mean()
        >= 0.9
    )


@parametrize_datasets("tables", "awkward_tables")
def test_release_gate_promotes_only_models_that_improve_on_holdout(
    spark, data_dir, tables, tmp_path
):
    result = collect_sorted_rows(
        serving.model_release_gate(spark, data_dir, str(tmp_path))
    )
    releases, expected_stages, best_correlation = (
        Releases(spark, str(tmp_path)),
        [],
        -np.inf,
    )
    for version, _, *metrics in result:
        weights = {
            row.token: np.array(row.vector)
            for row in releases.load(version).encoder.weights.collect()
        }
        _, holdout = brute_force.load_text_pairs(data_dir, weights).split()
        correlation = np.corrcoef(holdout.cosines(), holdout.scores)[0, 1]
        assert metrics == pytest.approx(
            [len(holdout.rows), holdout.cosines().mean(), correlation, holdout.loss()]
        )
        assert releases.load(version).is_complete == (correlation > best_correlation)
        if correlation > best_correlation:
            expected_stages = [
                stage.replace("Production", "Archived") for stage in expected_stages
            ]
        expected_stages.append(
            "Production" if correlation > best_correlation else "None"
        )
        best_correlation = max(best_correlation, correlation)
    assert [row[:2] for row in result] == list(zip((1, 2, 3), expected_stages))
    decisions = releases.metrics.read().where(
        "metric = 'promoted' AND variant = 'candidate'"
    )
    assert decisions.agg(F.count("*"), F.sum("metric_value")).first() == (
        2,
        2 - expected_stages.count("None"),
    )
    # The awkward_tables dataset has random labels, so training is not expected to improve its metrics.
    if data_dir == tables:
        assert (
            result[1][5] <= 0.8 * result[0][5] and result[1][4] >= result[0][4] + 0.05
        )


def test_listing_is_valid_from_arrival_until_newer_update_arrives(spark):
    def to_timestamp(minute: int) -> datetime:
        return datetime(2024, 3, 4, minute // 60, minute % 60)

    changes = [
        (1, 10, 20, "b"),
        (2, 5, 30, "late"),
        (3, 15, 40, None),
        (4, 12, 200, "later"),
        (5, 90, 300, "c"),
    ]
    rows = [
        (
            update_id,
            7,
            to_timestamp(event_minute),
            to_timestamp(arrival_minute),
            text is None,
            None,
            text,
        )
        for update_id, event_minute, arrival_minute, text in changes * 2
    ]
    documents = frame(spark, DOCUMENTS_SCHEMA, [(7, None, "a"), (8, None, "x")])
    assert collect_sorted_rows(
        listing_history(documents, frame(spark, "product_updates", rows))
    ) == [
        (7, "a", None, None, to_timestamp(20)),
        (7, "b", 1, to_timestamp(20), to_timestamp(40)),
        (7, "c", 5, to_timestamp(300), None),
        (8, "x", None, None, None),
    ]
