"""Tests for the pipelines that build and register models, and the CLI that runs them."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscout import cli
from shelfscout.bounded import BROADCAST_BYTES_SETTING
from shelfscout.encoders import HashingEncoder
from shelfscout.model import ProductSearch
from shelfscout.plans import builds, inputs, search
from shelfscout.releases import Releases
from shelfscout.sources.delimited import LABELS, PRODUCTS, QUERIES
from shelfscout.sources.metrics_log import MetricsLog
from shelfscout.sources.tables import MissingTableError
from tests import awkward_catalog, brute_force
from tests.helpers import frame, collect_sorted_rows


def get_version_stages(spark, home, name: str = "base") -> list[str]:
    return [
        version.stage
        for version in Releases(spark, str(home), name).registry.versions()
    ]


def test_rebuild_replaces_production_version_unless_empty(
    spark, awkward_tables, tmp_path
):
    home = f"{tmp_path}/home"
    first, second = (
        builds.base_search_build(spark, awkward_tables, home).first() for _ in range(2)
    )
    assert first.asDict() == pytest.approx(second.asDict())
    assert get_version_stages(spark, home) == ["Archived", "Production"]
    assert [
        run.cos_sim for run in MetricsLog(spark, f"{home}/metrics").by_run().collect()
    ] == pytest.approx([first.cos_sim] * 2)

    empty_build = builds.base_search_build(
        spark, awkward_catalog.write(tmp_path, empty=("feed_lines",)), home
    )
    assert collect_sorted_rows(empty_build) == [("base", 0, 0, None, None)]
    registry = Releases(spark, home).registry
    with pytest.raises(ValueError, match="not complete"):
        registry.promote(3)
    assert registry.get().folder.startswith(f"file:{home}/models/")
    assert (
        ProductSearch.load_version(spark, registry.get()).index.read().count()
        == first.documents
    )

    registry.promote(1)
    assert get_version_stages(spark, home) == ["Production", "Archived", "None"]
    with pytest.raises(LookupError, match="version 4"):
        registry.promote(4)


@pytest.mark.parametrize(
    ("data_dir", "budget"),
    [("tables", 1 << 27), ("awkward_tables", 1 << 27), ("awkward_tables", 1)],
    indirect=["data_dir"],
)
def test_tuned_build_metrics_match_registered_model(
    spark, configure, data_dir, tmp_path, budget
):
    configure({BROADCAST_BYTES_SETTING: budget})
    result = builds.tuned_search_build(spark, data_dir, str(tmp_path)).first().asDict()
    model = Releases(spark, str(tmp_path), "tuned").load()
    tuned_weights = {
        row.token: np.array(row.vector) for row in model.encoder.weights.collect()
    }

    expected = {
        "variant": "tuned",
        "documents": len(brute_force.encode_documents(data_dir).ids),
    }
    for variant, weights in (
        ("base", brute_force.base_weights(data_dir)),
        ("tuned", tuned_weights),
    ):
        pairs = brute_force.load_text_pairs(data_dir, weights)
        expected["pairs"] = len(pairs.rows)
        expected[f"{variant}_cos_sim"] = pairs.cosines().mean()
        expected[f"{variant}_corr_coef"] = np.corrcoef(pairs.cosines(), pairs.scores)[
            0, 1
        ]
        expected[f"{variant}_loss"] = pairs.loss()
    assert result == pytest.approx(expected)
    assert (
        result["tuned_loss"] <= 0.9 * result["base_loss"]
        and result["tuned_corr_coef"] > result["base_corr_coef"]
    )

    indexed = model.index.read().toPandas()
    np.testing.assert_allclose(
        np.stack(indexed.embedding),
        brute_force.encode(indexed.product_text, tuned_weights),
        atol=1e-12,
    )
    assert (
        get_version_stages(spark, tmp_path),
        get_version_stages(spark, tmp_path, "tuned"),
    ) == ([], ["Production"])


def test_tuning_error_includes_missing_table_name(spark, awkward_tables, tmp_path):
    with pytest.raises(MissingTableError, match="'products'"):
        builds.build_tuned_model(
            spark,
            str(tmp_path),
            inputs.load_token_encoder(spark, awkward_tables),
            str(tmp_path),
        )


def test_empty_index_returns_no_hits(spark, tmp_path):
    hits = search.single_query_search(
        spark, awkward_catalog.write(tmp_path, empty=("products",))
    )
    assert hits.columns == [
        "rank",
        "product_id",
        "product_name",
        "product_description",
        "score",
    ]
    assert hits.isEmpty()


def test_predict_returns_hits_for_each_encodable_row_and_metric(spark, tmp_path):
    documents = frame(
        spark,
        "product_id bigint, product_name string, product_text string",
        [(1, "A", "oak"), (2, "B", "lamp")],
    )
    model = ProductSearch.build(documents, HashingEncoder(), str(tmp_path))
    queries = frame(
        spark,
        "asker int, query string",
        [(1, "oak"), (2, "oak"), (3, "Lamp!"), (4, "??"), (5, None)],
    )
    for metric, best_score in (("l2sq", 0.0), ("cosine", 1.0)):
        hits = model.predict(queries, k=1, metric=metric).drop("query", "rank")
        assert collect_sorted_rows(hits) == [
            (1, 1, "A", "oak", best_score),
            (2, 1, "A", "oak", best_score),
            (3, 2, "B", "lamp", best_score),
        ]


def test_cli_end_to_end(spark, awkward_tables, tmp_path, capsys):
    input_dir = tmp_path / "files"
    home = str(tmp_path / "home")
    input_dir.mkdir()
    contents = {
        PRODUCTS: [
            "1\tOak table" + "\t" * 7,
            "2\tLamp\t\t\tred brass lamp\t\t\t\t",
            "3\tWool rug" + "\t" * 7,
        ],
        QUERIES: ["1\ttable\t", "2\tlamp\t"],
        LABELS: ["1\t1\t1\tExact", "2\t1\t2\tIrrelevant", "3\t2\t2\tPartial"],
    }
    for file_spec, lines in contents.items():
        (input_dir / file_spec.file_name).write_text(
            "\n".join([file_spec.header, *lines])
        )

    cli.main(
        [
            "build",
            str(input_dir),
            home,
            "--judged-only",
            "--token-vectors",
            f"{awkward_tables}/token_vectors.parquet",
        ]
    )
    cli.main(["tune", home])
    cli.main(
        [
            "search",
            home,
            "--model",
            "tuned",
            "--query",
            "brass lamp",
            "--save",
            f"{tmp_path}/hits",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/hits").select("rank", "product_name")
    ) == [(1, "Lamp"), (2, "Oak table")]

    cli.main(
        [
            "run",
            "insert_batches",
            f"{home}/tables",
            "batch_size=2",
            "--save",
            f"{tmp_path}/batches",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/batches").select("batch_no", "documents")
    ) == [(0, 2), (1, 1)]

    capsys.readouterr()
    cli.main(["versions", home])
    assert "Production" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["search", str(tmp_path), "--query", "lamp"])
    assert "no version in production" in capsys.readouterr().err
