"""Test the Jaccard join against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscout.bounded import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from shelfscout.llm import divide_skip
from shelfscout.llm.divide_skip import Document, InvertedIndex
from shelfscout.llm.inverted_lists import Similarity
from shelfscout.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    find_connected_components,
    generate_words,
    words,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words(text)
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    pairs = combinations(
        sorted(
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets.items()
            if shingle_set
        ),
        2,
    )
    overlaps = (
        (left_id, right_id, len(left & right), len(left) + len(right))
        for (left_id, left), (right_id, right) in pairs
    )
    return [
        (left_id, right_id)
        for left_id, right_id, overlap, total in overlaps
        if 100 * overlap >= threshold_pct * (total - overlap)
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build a corpus with exact duplicates, near-threshold edits, overlapping windows and boilerplate-heavy texts."""
    rng = random.Random(0)

    def apply_random_edits(original: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), num_edits)
        return [
            f"e{rng.randrange(3)}" if position in positions else word
            for position, word in enumerate(original)
        ]

    original = generate_words(rng, 90)
    boilerplate = generate_words(rng, 60)
    chain = generate_words(rng, 400)
    numbers = range(104)
    word_lists = [original] * 30 + [
        apply_random_edits(original, rng.randrange(1, 5)) for _ in range(60)
    ]
    word_lists += [
        boilerplate + generate_words(rng, rng.randrange(3, 40)) for _ in range(60)
    ]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 12)]
    word_lists += [generate_words(rng, rng.randrange(1, 80)) for _ in range(40)]
    word_lists += [
        [f"{prefix}{number}" for number in numbers[:end]]
        for prefix, end in zip("aabb", (104, 79, 104, 78))
    ]
    corpus = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        LONG_TEXT[2000:],
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("budgets", "shard_postings"),
    [({}, 200_000), ({HOT_KEY_ROWS_SETTING: 50, BROADCAST_BYTES_SETTING: 1}, 1500)],
    ids=["roomy", "everything split"],
)
def test_near_duplicate_groups_match_brute_force(
    spark, configure, texts, budgets, shard_postings
):
    configure(budgets)
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    roots = find_connected_components(shingle_sets, find_similar_pairs(shingle_sets))
    doc_id, text = next(iter(texts.items()))
    docs_df = frame(
        spark,
        DOCS_SCHEMA,
        [*texts.items(), (None, text), (doc_id, text), (doc_id, "zzz")],
    ).repartition(3)
    docs_df = docs_df.withColumns({"label": F.lit("clash"), "n_shingles": F.lit(-1)})
    groups_df = near_duplicate_groups(docs_df, shard_postings=shard_postings)
    assert collect_sorted_rows(groups_df) == sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


def test_similar_pairs_finds_all_matches_between_distinct_shingle_sets(spark, texts):
    shingle_sets = {
        doc_id: shingles(text, 3)
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set
    }
    expected = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 60
    )
    expected += [
        (min_id_by_set[shingle_set], doc_id)
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set and min_id_by_set[shingle_set] != doc_id
    ]
    pairs = collect_sorted_rows(
        similar_pairs(
            frame(spark, DOCS_SCHEMA, list(texts.items())),
            Similarity(60, 3),
            shard_postings=2000,
        )
    )
    assert sorted((*sorted(pair[:2]), *pair[2:]) for pair in pairs) == sorted(
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right]),
            len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in expected
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (3, "a b", "x"),
        (1, "A  B", "y"),
        (2, "c", None),
        (4, None, "z"),
        (5, None, "z"),
        (None, "c", "w"),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, f"{DOCS_SCHEMA}, row string", rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row"]
    assert collect_sorted_rows(deduplicated_df) == rows[1:]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(frame(spark, DOCS_SCHEMA, [])).collect() == []


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), max_size=25),
    st.lists(st.integers(1, 40), min_size=12, max_size=12),
    st.integers(1, 100),
)
@settings(deadline=None, max_examples=300)
def test_divide_skip_search_matches_brute_force(list_id_sets, weights, threshold_pct):
    def sum_weights(list_ids) -> int:
        return sum(weights[list_id] for list_id in list_ids)

    documents = [
        Document(
            sum_weights(list_ids) + doc_id % 3,
            doc_id,
            doc_id,
            list(list_ids),
            [weights[list_id] for list_id in list_ids],
        )
        for doc_id, list_ids in enumerate(list_id_sets)
    ]
    index = InvertedIndex(documents, Similarity(threshold_pct))
    for query in documents:
        overlaps = [
            (other, sum_weights({*query.lists} & {*other.lists}))
            for other in sorted(documents)
            if other < query
        ]
        assert list(index.search(query)) == [
            (other, overlap)
            for other, overlap in overlaps
            if 100 * overlap
            >= threshold_pct * (query.n_shingles + other.n_shingles - overlap)
        ]


def test_clustering_near_duplicates_takes_linear_work(monkeypatch):
    pop_calls = []
    original_heappop = divide_skip.heappop
    monkeypatch.setattr(
        divide_skip,
        "heappop",
        lambda heap: pop_calls.append(1) or original_heappop(heap),
    )
    rng = random.Random(0)
    near_duplicates = [
        Document(40, doc_id, doc_id, rng.sample(range(42), 40), [1] * 40)
        for doc_id in range(3000)
    ]
    index = InvertedIndex(near_duplicates, Similarity())
    for query in index.documents:
        for match, _ in index.search(query):
            index.groups.join(query.label, match.label)
    assert {index.groups.root(doc.label) for doc in near_duplicates} == {0}
    assert len(pop_calls) < 30 * len(near_duplicates)
