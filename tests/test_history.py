"""Tests that request replay returns exact results and deduplicates searches by query text."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from shelfscout.bounded import BROADCAST_BYTES_SETTING
from shelfscout.encoders import TokenVectorEncoder
from shelfscout.operators import history
from tests.helpers import frame, collect_sorted_rows

# Number of text versions for each changing product, keyed by product ID. Each version is valid for one minute.
VERSIONS = {7: 30, 8: 10}
MINUTES = 31


def at(minute: int) -> datetime:
    return datetime(2024, 3, 4) + timedelta(minutes=minute)


@pytest.mark.parametrize(
    ("budget", "constant"),
    [(1 << 20, [40, 41, 99]), (1, [40])],
    ids=["broadcast", "tiles"],
)
def test_falls_back_to_per_request_search_only_when_candidates_are_exhausted(
    spark, configure, monkeypatch, budget, constant
):
    weights = [(f"w{i}", [np.cos(i / 50), np.sin(i / 50)]) for i in range(100)]
    encoder = TokenVectorEncoder(
        frame(spark, "token string, vector array<float>", weights), 2
    )
    assert encoder.vocabulary is not None
    configure({BROADCAST_BYTES_SETTING: budget})
    listings = [
        (product_id, f"w{product_id}", None, None, None) for product_id in constant
    ]
    for product_id, num_versions in VERSIONS.items():
        listings += [
            (product_id, f"w{i}", i, at(i), at(i + 1)) for i in range(num_versions)
        ]
    requests = [(minute, "w0", at(minute)) for minute in range(MINUTES)]
    fallback_request_ids = []
    original_nearest = history.nearest

    def spy_nearest(queries, *args, **kwargs):
        if "request_id" in queries.columns:
            fallback_request_ids.extend(
                collect_sorted_rows(queries.select("request_id"))
            )
        return original_nearest(queries, *args, **kwargs)

    monkeypatch.setattr(history, "nearest", spy_nearest)
    schema = "product_id long, product_text string, update_id long, valid_from timestamp_ntz, valid_to timestamp_ntz"
    requests_df = frame(
        spark, "request_id long, query string, received_at timestamp_ntz", requests
    )
    hits = history.replay_requests(
        requests_df, frame(spark, schema, listings), encoder, k=2
    )
    expected = []
    for minute in range(MINUTES):
        valid_versions = [
            (product_id, minute)
            for product_id, num_versions in VERSIONS.items()
            if minute < num_versions
        ]
        expected += [
            (minute, rank, *hit)
            for rank, hit in zip(
                (1, 2), valid_versions + [(product_id, None) for product_id in constant]
            )
        ]
    assert collect_sorted_rows(hits.drop("score")) == expected
    assert fallback_request_ids == [(minute,) for minute in range(4, MINUTES)]
