"""Sample the sources of a corpus to match target weights, with a cap on epochs per source.

Uses only DataFrame operations. A null source is treated as a regular source, and a null or negative size counts as 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.ordering import running_total, hash_slice_id, with_row_number
from shelfscout.operators.skew import lookup_join
from shelfscout.workspace import materialize, materialize_with_total

MAX_EPOCHS = 3

# Limits for filling a source's remaining budget: the lookahead, in multiples of its longest document's size,
# and the maximum number of documents skipped because they do not fit.
_LOOK_AHEAD, _PATIENCE = 4, 64


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "position"
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        ((F.col("position") - 1) % len(weights)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def water_fill(
    sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target``: each source's share of ``budget`` by ``weight``, capped at ``max_epochs`` times ``source_size``.

    Each source is allocated its weight times a common level. Sources over their cap are clamped, and the level rises
    to redistribute the excess; this repeats until no more sources are clamped. Each iteration runs one aggregation
    over ``sources``, which should be materialized. If the caps sum to less than the budget, every source with a
    positive weight is allocated its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_num_clamped = 0.0, -1
    while True:
        is_clamped = cap <= weight * level
        num_clamped, clamped_total, unclamped_weight = sources.agg(
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, cap)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget - (clamped_total or 0)) / unclamped_weight)
        prev_num_clamped = num_clamped


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines the number of copies of each document.

    ``sources`` has one row per source with its source_size, weight and target. Each document is included
    ``whole_epochs`` times, plus once more if its seeded hash (``draw``) is at most ``last_draw`` and is not in
    ``passed_over``. The copy count depends only on the document's id and its source's row, so applying a mix does
    not shuffle the texts.
    """

    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        budget: float | None = None,
        max_epochs: float = MAX_EPOCHS,
        seed: int = 0,
    ) -> Mix:
        """Allocate ``budget`` (default: the sum of all sizes) across the sources in ``sizes`` (doc_id, source, size).

        ``sizes`` is read several times and should be materialized. Sources with no positive weight in ``weights``
        (source, weight) get nothing; multiple weights for a source are summed. The final partial epoch samples
        documents in hash order, skips those that exceed the remaining budget, and stops closest to the target. The
        error is at most half a document, and usually a few words. Rows of a source with the same doc_id, including
        null, share a hash and are sampled together.
        """
        sizes = sizes.select(
            _source_key(),
            _sampling_hash(seed),
            F.greatest("size", F.lit(0)).cast("bigint").alias("size"),
        )
        grouped_weights = weights.where(
            "weight > 0 AND weight < double('inf')"
        ).groupBy(_source_key())
        sources, total_size = materialize_with_total(
            sizes.groupBy("source_key")
            .agg(F.sum("size").alias("source_size"), F.max("size").alias("longest"))
            .join(
                grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
                "source_key",
                "left",
            )
            .fillna(0.0, ["weight"]),
            F.col("source_size"),
        )
        targets = (
            water_fill(sources, total_size if budget is None else budget, max_epochs)
            .withColumn(
                "whole_epochs",
                F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))"),
            )
            .withColumn("rest", F.expr("target - whole_epochs * source_size"))
        )
        partial_epochs = _partial_epochs(
            sizes, targets.where("rest > 0").select("source_key", "rest", "longest")
        )
        planned = targets.join(partial_epochs, "source_key", "left").drop(
            "rest", "longest"
        )
        return cls(
            materialize(planned.select("source_key.source", "*").drop("source_key")),
            seed,
        )

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``source_size``, ``target`` and ``copies`` columns. Unknown sources get 0 copies."""
        return self._counted(docs.drop("source_size", "target", "copies")).select(
            "row.*", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row once per planned copy, with its columns unchanged."""
        return (
            self._counted(docs)
            .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
            .select("row.*")
        )

    def _counted(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            _source_key(), _sampling_hash(self.seed), F.struct("*").alias("row")
        )
        sources = self.sources.select(_source_key(), "*").drop("source", "weight")
        is_sampled = "draw <= last_draw AND NOT array_contains(passed_over, draw)"
        copies = F.expr(f"coalesce(whole_epochs, 0) + if({is_sampled}, 1, 0)")
        return lookup_join(rows, sources, "source_key", "left").withColumn(
            "copies", copies
        )


def _partial_epochs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute each source's last_draw and passed_over. The running total is sliced to handle very large sources.

    Only a lookahead window starting at the first document that does not fit is collected. Its total size is a small
    multiple of ``longest``, which bounds the number of documents regardless of source size.
    """
    by_hash = (
        lookup_join(sizes, budgets, "source_key")
        .groupBy(*budgets.columns, "draw")
        .agg(F.sum("size").alias("size"))
    )
    sliced = by_hash.withColumn("slice", hash_slice_id(by_hash, "draw"))
    cumulative = running_total(
        sliced, ["draw"], F.col("size"), "so_far", ["source_key"]
    )
    fits = F.col("so_far") <= F.col("rest")
    cutoffs = (
        cumulative.where(f"so_far - size < rest + {_LOOK_AHEAD}D * longest")
        .groupBy("source_key", "rest")
        .agg(
            F.max(F.when(fits, F.col("draw"))).alias("last_draw"),
            (F.col("rest") - F.max(F.when(fits, F.col("so_far")).otherwise(0))).alias(
                "gap"
            ),
            F.sort_array(
                F.collect_list(
                    F.when(~fits & (F.col("size") > 0), F.struct("draw", "size"))
                )
            ).alias("ahead"),
        )
    )
    return cutoffs.select(
        "source_key", _fill_remaining_budget().alias("end")
    ).selectExpr(
        "source_key",
        "end.last_draw",
        "array_remove(end.passed_over, end.last_draw) AS passed_over",
    )


def _fill_remaining_budget() -> Column:
    """Greedily fill ``gap`` with the documents in ``ahead``, tracking the cutoff closest to the target."""

    def update_state(acc: Column, doc: Column) -> Column:
        fits = doc.size <= acc.gap
        error = F.abs(acc.gap - doc.size)
        next_state = F.struct(
            F.when(fits, error).otherwise(acc.gap).alias("gap"),
            F.least(error, acc.miss).alias("miss"),
            F.when(error < acc.miss, doc.draw)
            .otherwise(acc.last_draw)
            .alias("last_draw"),
            F.when(fits, acc.passed_over)
            .otherwise(F.array_append(acc.passed_over, doc.draw))
            .alias("passed_over"),
        )
        return F.when(F.size(acc.passed_over) < _PATIENCE, next_state).otherwise(acc)

    initial_state = F.expr(
        "struct(gap, gap AS miss, last_draw, CAST(array() AS array<bigint>) AS passed_over)"
    )
    return F.aggregate("ahead", initial_state, update_state)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")).alias("draw")
