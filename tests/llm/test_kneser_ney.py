"""Test the Kneser-Ney language model against a dictionary-based implementation of the textbook formulas."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscout.llm.hash_arrays import HashArray
from shelfscout.llm.kneser_ney import FALLBACK_DISCOUNTS, LanguageModel
from tests.helpers import assert_same_rows, frame, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, words

START, END, UNSEEN = "start", "end", "unseen"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.frequencies = Counter(
            ngram[-1] for text in texts for ngram in self.grams(text)
        )
        self.kept = Counter()
        self.totals = Counter()
        self.freed = defaultdict(float)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for _ in range(order):
            discounts = self.discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3)]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3)]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(n: Counter) -> tuple[float, ...]:
        if not (n[1] and n[2] and n[3] and n[4]):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        estimates = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return (0, *estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def grams(self, text: str | None) -> list[tuple]:
        padded = [*[START] * (self.order - 1), *words(text), END]
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (self.kept[ngram] + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        smoothed_total = self.frequencies.total() + len(self.frequencies) + 1
        unigram_counts = [self.frequencies[ngram[-1]] for ngram in ngrams]
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        return (
            len(ngrams),
            sum(map(bool, unigram_counts)),
            base_score,
            score,
            10 ** (-score / len(ngrams)),
        )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        "one",
        *(" ".join(generate_words(rng, rng.randrange(200), 300)) for _ in range(200)),
    ]


@pytest.mark.parametrize(
    ("order", "passes", "shard_tokens"),
    [(2, 1, 750_000), (3, 4, 5_000), (4, 2, 12_000)],
)
def test_scores_match_reference_regardless_of_sharding(
    spark, tmp_path, texts, order, passes, shard_tokens
):
    rows = [*enumerate(texts), (None, "never seen before"), (3, "one")]
    docs_df = (
        frame(spark, DOCS_SCHEMA, rows)
        .withColumns({"score": F.lit("clash"), "row": F.lit(0)})
        .repartition(2)
    )
    LanguageModel.train(
        docs_df.where("doc_id < 180"), str(tmp_path), order, passes, shard_tokens
    )
    model = LanguageModel.open(spark, str(tmp_path))
    reference = ReferenceModel([*texts[:180], "one"], order)
    assert (model.train_tokens, model.vocabulary) == (
        reference.frequencies.total(),
        len(reference.frequencies),
    )
    assert model.counts.passes == passes

    expected = [(doc_id, *reference.figures(text)) for doc_id, text in rows]
    assert_same_rows(collect_sorted_rows(model.score(docs_df)), expected)
    assert_same_rows(
        collect_sorted_rows(model.score(docs_df, most_mapped_shards=0)), expected
    )


def test_conditional_probabilities_sum_to_one_with_estimated_discounts(spark):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, 100)) for _ in range(200)]
    reference = ReferenceModel(texts, 3)
    model = LanguageModel.train(frame(spark, DOCS_SCHEMA, list(enumerate(texts))))
    assert all(tuple(discounts) != FALLBACK_DISCOUNTS for discounts in model.discounts)
    assert_same_rows(
        collect_sorted_rows(
            model.score(frame(spark, DOCS_SCHEMA, [(0, "w1 w2 w1 x")]))
        ),
        [(0, *reference.figures("w1 w2 w1 x"))],
    )
    for context in [(START, START), (b"w1", b"w1"), (UNSEEN, b"w2"), (UNSEEN, UNSEEN)]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.frequencies, UNSEEN]
        ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_treats_all_words_as_unknown(spark):
    model = LanguageModel.train(frame(spark, DOCS_SCHEMA, []))
    assert collect_sorted_rows(
        model.score(frame(spark, DOCS_SCHEMA, [(1, "two words")]))
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert model.score(frame(spark, DOCS_SCHEMA, [])).collect() == []


@given(
    st.integers(0, 3000),
    st.integers(0, 2**32),
    st.sampled_from([2**14, 2**50, 2**64]),
    st.booleans(),
)
@settings(deadline=None)
def test_hash_array_lookup_finds_exactly_the_stored_hashes(
    num_hashes, seed, hash_range, store_full_hashes
):
    rng = np.random.default_rng(seed)
    hashes = np.unique(rng.integers(2**64 - hash_range, 2**64, num_hashes, np.uint64))
    is_stored = rng.random(len(hashes)) < 0.5
    counts = rng.integers(1, 30, (2, len(hashes))) * is_stored
    table = HashArray.build(
        hashes[is_stored], np.ascontiguousarray(counts[:, is_stored]), store_full_hashes
    )
    assert (table.look_up(hashes) == counts).all()
