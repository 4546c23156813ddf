"""Tests that scanning stored blocks loads only a few into memory at a time."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from shelfscout.operators.blocks import Blocks


def test_task_reads_blocks_in_small_batches(spark):
    blocks = Blocks(
        spark.range(24, numPartitions=1),
        lambda batch: ({"values": np.ones(1 << 17)} for _ in batch["id"]),
    )
    stored = blocks.stored("values")
    assert (
        stored.sum(lambda block: block["values"].sum(keepdims=True), (1,)) == 24 << 17
    )
    batch_counts = replace(
        stored, read=lambda batch: [{"counts": np.array([1, len(batch)])}]
    )
    num_batches, num_blocks = batch_counts.sum(lambda block: block["counts"], (2,))
    assert num_blocks == 24 and num_batches >= 8
