"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) over the weighted posting lists of one shard.

Finds the documents that appear in a query's posting lists with a total weight of at least T. The longest lists, with
a total weight L < T, are split off. The short lists are merged with a heap, skipping documents that cannot reach
T - L. Only the remaining candidates are looked up in the long lists, using binary search.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from math import log2
from typing import NamedTuple

from shelfscout.llm.inverted_lists import Similarity

# Cost ratio of a binary search step to a merge step, taken from the paper. Determines L.
_PROBE_COST = 0.0085


class Document(NamedTuple):
    """A document, ordered by shingle count. Documents with the same ``label`` are already known to be connected."""

    n_shingles: int
    doc_id: int
    label: int
    lists: list[int]
    weights: list[int]


class Groups:
    """Union-find over labels. The root of each group is its smallest label."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def root(self, label: int) -> int:
        parents = self._parents
        while label in parents:
            parent = parents[label]
            parents[label] = label = parents.get(parent, parent)
        return label

    def join(self, label: int, other: int) -> None:
        smaller, larger = sorted((self.root(label), self.root(other)))
        if smaller != larger:
            self._parents[larger] = smaller


class _Postings:
    """A posting list of sorted document indices. ``jumps`` holds skip pointers past entries of the same group."""

    __slots__ = ("numbers", "jumps")

    def __init__(self):
        self.numbers: list[int] = []
        self.jumps: dict[int, int] = {}


class InvertedIndex:
    """An inverted index of documents sorted by size, so a query's candidates form a contiguous index range.

    Searches skip the query's own group. A caller that merges ``groups`` as matches are yielded therefore processes
    only one match per group of near-duplicates, regardless of its size.
    """

    def __init__(self, documents: Iterable[Document], similarity: Similarity):
        self.documents = sorted(documents)
        self.groups = Groups()
        self._similarity = similarity
        self._sizes = [document.n_shingles for document in self.documents]
        self._labels = [document.label for document in self.documents]
        self._lists: dict[int, _Postings] = defaultdict(_Postings)
        for doc_index, document in enumerate(self.documents):
            for list_id in document.lists:
                self._lists[list_id].numbers.append(doc_index)

    def search(self, query: Document) -> Iterator[tuple[Document, int]]:
        """Yield (document, overlap) for each match that sorts before ``query`` and is not in its group."""
        similarity = self._similarity
        size = query.n_shingles
        lists = [
            (self._lists[list_id], weight)
            for list_id, weight in zip(query.lists, query.weights)
            if list_id in self._lists
        ]
        max_size = similarity.largest_partner(size, sum(weight for _, weight in lists))
        start = bisect_left(self._sizes, similarity.smallest_partner(size))
        end = min(
            bisect_right(self._sizes, max_size),
            bisect_left(self.documents, (size, query.doc_id)),
        )
        if start >= end:
            return
        min_overlap = similarity.required_overlap(size, self._sizes[start])
        short_lists, long_lists, long_weight = _split_posting_lists(lists, min_overlap)
        for doc_index, overlap in self._merge_skip(
            short_lists, range(start, end), min_overlap - long_weight, query.label
        ):
            overlap += long_weight
            required_overlap = similarity.required_overlap(size, self._sizes[doc_index])
            for doc_indices, weight in long_lists:
                if overlap < required_overlap:
                    break
                if doc_indices[bisect_right(doc_indices, doc_index) - 1] != doc_index:
                    overlap -= weight
            if overlap >= required_overlap:
                yield self.documents[doc_index], overlap

    def _merge_skip(
        self,
        lists: list[tuple[_Postings, int]],
        candidates: range,
        min_weight: int,
        label: int,
    ) -> Iterator[tuple[int, int]]:
        """Yield (document index, total weight) for candidates with at least ``min_weight`` across ``lists``."""
        heap, cursors = [], [0] * len(lists)
        to_advance = range(len(lists))
        target = candidates.start
        while True:
            root = self.groups.root(label)
            for list_index in to_advance:
                postings, weight = lists[list_index]
                cursors[list_index] = cursor = self._seek(
                    postings, cursors[list_index], target, root
                )
                if (
                    cursor < len(postings.numbers)
                    and postings.numbers[cursor] < candidates.stop
                ):
                    heappush(heap, (postings.numbers[cursor], weight, list_index))
            if not heap:
                return
            doc_index = heap[0][0]
            total_weight = 0
            to_advance = []
            # Skipping to the next heap entry is safe: skipped documents cannot reach min_weight from the popped lists.
            while heap and (
                heap[0][0] == doc_index or total_weight + heap[0][1] < min_weight
            ):
                _, weight, list_index = heappop(heap)
                total_weight += weight
                to_advance.append(list_index)
            if total_weight >= min_weight:
                yield doc_index, total_weight
                target = doc_index + 1
            elif heap:
                target = heap[0][0]
            else:
                return

    def _seek(self, postings: _Postings, place: int, target: int, root: int) -> int:
        """Return the first position at or after ``place`` with a document index >= ``target`` outside group ``root``."""
        doc_indices, skipped = postings.numbers, []
        place = bisect_left(doc_indices, target, place)
        while (
            place < len(doc_indices)
            and self.groups.root(self._labels[doc_indices[place]]) == root
        ):
            skipped.append(place)
            place = postings.jumps.get(place, place + 1)
        for position in skipped:
            postings.jumps[position] = place
        return place


def _split_posting_lists(
    lists: list[tuple[_Postings, int]], required: int
) -> tuple[list, list[tuple[list[int], int]], int]:
    """Return the short lists, the long lists in ascending order of length, and the long lists' total weight."""
    short_lists = sorted(lists, key=lambda entry: len(entry[0].numbers))
    long_lists = []
    long_weight = 0
    max_long_weight = min(
        required - 1,
        required / (_PROBE_COST * log2(len(short_lists[-1][0].numbers)) + 1),
    )
    while long_weight + short_lists[-1][1] <= max_long_weight:
        postings, weight = short_lists.pop()
        long_lists.append((postings.numbers, weight))
        long_weight += weight
    return short_lists, long_lists[::-1], long_weight
