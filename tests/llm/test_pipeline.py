"""Tests that validate each corpus pipeline stage against the previous stage's output."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from shelfscout.sources.tables import load_published_table, table_path
from tests.llm.corpus import find_connected_components, token_ids
from tests.llm.test_jaccard_join import find_similar_pairs, shingles

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, small_tables, tmp_path):
    packed = corpus_pipeline.run(spark, small_tables, str(tmp_path)).toPandas()
    docs, labels = (
        pd.read_parquet(table_path(small_tables, name))
        for name in ("documents", "labels")
    )
    filtered, deduplicated, mixed = (
        load_published_table(spark, str(tmp_path), name).toPandas()
        for name in STAGE_NAMES[:3]
    )
    assert all(
        output.dtypes.equals(docs.dtypes) for output in (filtered, deduplicated, mixed)
    )

    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.97

    shingle_sets = dict(zip(filtered.doc_id, map(shingles, filtered.text)))
    assert sorted(deduplicated.doc_id) == sorted(
        set(
            find_connected_components(
                shingle_sets, find_similar_pairs(shingle_sets)
            ).values()
        )
    )
    assert len(deduplicated) < len(filtered) < len(docs)

    copy_counts = Counter(mixed.doc_id)
    assert (
        copy_counts.keys() < set(deduplicated.doc_id) and max(copy_counts.values()) == 3
    )
    assert mixed.n_chars.sum() == pytest.approx(deduplicated.n_chars.sum(), rel=0.1)

    last_pieces = packed[
        packed.piece == packed.groupby("doc_id").piece.transform("max")
    ]
    token_arrays = [np.array(token_ids(text), "<u4") for text in mixed.text]
    assert Counter(last_pieces.ids_crc32) == Counter(
        zlib.crc32(tokens[-2048:]) for tokens in token_arrays
    )
    assert packed.length.sum() == sum(map(len, token_arrays))
    assert packed.groupby("sequence_id").length.sum().max() == 2048


@pytest.mark.parametrize("rows", [0, 3], ids=["no rows", "only nulls"])
def test_stages_handle_empty_input_and_null_columns(spark, tmp_path, rows):
    null_columns = [
        f"string(NULL) AS {name}"
        for name in ("text", "source", "size", "score", "copies", "component_id")
    ]
    spark.range(rows).selectExpr("id AS doc_id", *null_columns).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        table_path(str(tmp_path), "labels")
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages").collect() == []
    )
    assert (
        load_published_table(spark, f"{tmp_path}/stages", "near_duplicates").count()
        == rows
    )


def test_resume_skips_only_stages_completed_by_interrupted_run(
    spark, small_tables, tables, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], set()

    def run_stub_stage(name, session, docs, _):
        started_stages.append(name)
        if name in failing_stages:
            raise InterruptedError(name)
        return docs.selectExpr("doc_id", f"{len(started_stages)} AS call")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(run_stub_stage, name)) for name in "abc"],
    )
    run = partial(corpus_pipeline.run, spark, output_dir=str(tmp_path))
    run(small_tables, resume=True)
    failing_stages.add("b")
    with pytest.raises(InterruptedError):
        run(small_tables)
    failing_stages.clear()
    assert run(small_tables, resume=True).first().call == 7
    assert "".join(started_stages) == "abc" + "ab" + "bc"
    with pytest.raises(ValueError, match="The last run"):
        run(tables, resume=True)
