"""Containment search for short texts inside long ones, using MinHash sketches partitioned by size.

Comparing two sketches estimates Jaccard similarity, which is near zero when a short text is contained in a much longer
one. Instead, only the short text is sketched, using its smallest shingle hashes, and the sketch is looked up among all
hashes of the long text (containment MinHash; Koslicki and Zabeti, 2019). As in LSH Ensemble (Zhu et al., VLDB 2016),
items are partitioned by size and each partition is tuned to its upper bound: its sketch size exceeds the number of
missing shingles allowed for its largest item. Candidate generation therefore has no false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from claimloom.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    concat_ranges,
    runs,
    iter_slices,
)
from claimloom.llm.hashing import Words, split_words

# Sketch values beyond the allowed misses. A candidate needs this many hits, so one common phrase is not enough.
EXTRA_SKETCH_VALUES = 4


class Match(NamedTuple):
    """Text ``text_no`` contains ``n_shared`` of the ``n_shingles`` distinct shingles of item ``item_no``."""

    text_no: int
    item_no: int
    n_shared: int
    n_shingles: int


def shingle_set(text: str, width: int) -> set[tuple[str, ...]]:
    """Return the distinct shingles of ``width`` words, ignoring case, punctuation and whitespace."""
    words = split_words(text)
    return set(zip(*(words[start:] for start in range(width))))


@dataclass(frozen=True, eq=False)
class _Partition:
    """Inverted index from sorted sketch ``values`` to item indices, for items of similar size."""

    values: np.ndarray
    item_nos: np.ndarray
    least_text_size: int

    def hits(
        self, text_ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matching text's index with the item index of every sketch hit. ``hashes`` must be ascending."""
        end = np.searchsorted(hashes, self.values[-1], side="right")
        positions = np.searchsorted(self.values, hashes[:end])
        is_hit = (self.values[positions] == hashes[:end]) & (
            sizes[text_ids[:end]] >= self.least_text_size
        )
        hit_text_ids, positions = np.divmod(
            np.unique(text_ids[:end][is_hit] << 32 | positions[is_hit]), 2**32
        )
        n_items = (
            np.searchsorted(self.values, self.values[positions], side="right")
            - positions
        )
        for group in runs(hit_text_ids):
            yield int(hit_text_ids[group.start]), self.item_nos[
                concat_ranges(positions[group], n_items[group])
            ]


class ContainmentIndex:
    """Finds the ``items`` for which a text contains at least a ``threshold`` fraction of their distinct shingles."""

    def __init__(
        self, items: Sequence[str], shingle_width: int, threshold: float
    ) -> None:
        self._items, self._width = items, shingle_width
        sizes = [len(shingle_set(item, shingle_width)) for item in items]

        def min_overlap(size: int) -> int:
            return math.ceil(threshold * size - 1e-9)

        self._needed_shingles = [min_overlap(size) for size in sizes]
        self._needed_hits = np.ones(len(items), np.int64)
        sketches_by_size = defaultdict(dict)
        for item_id, (size, hashes) in enumerate(zip(sizes, self._item_hashes())):
            if size:
                upper_bound = 2 ** size.bit_length()
                sketch = np.unique(hashes)[
                    : upper_bound - min_overlap(upper_bound) + EXTRA_SKETCH_VALUES
                ]
                sketches_by_size[upper_bound][item_id] = sketch
                self._needed_hits[item_id] = len(sketch) - (size - min_overlap(size))
        self._partitions = [
            self._partition(sketches) for sketches in sketches_by_size.values()
        ]

    def candidates(self, texts: Sequence[str]) -> list[tuple[int, int]]:
        """Return the sorted (text index, item index) pairs with enough sketch hits to be candidates."""
        text_ids, hashes = Words(texts).shingles(self._width)
        sizes = np.bincount(text_ids, minlength=len(texts))
        order = hashes.argsort()
        text_ids, hashes = text_ids[order], hashes[order]
        pairs = []
        for partition in self._partitions:
            for text_id, hits in partition.hits(text_ids, hashes, sizes):
                item_ids, n_hits = np.unique(hits, return_counts=True)
                pairs += [
                    (text_id, item_id)
                    for item_id in item_ids[
                        n_hits >= self._needed_hits[item_ids]
                    ].tolist()
                ]
        return sorted(pairs)

    def search(self, texts: Sequence[str]) -> Iterator[Match]:
        """Verify candidates by exact shingle comparison and yield the matches."""
        get_text_shingles = lru_cache(maxsize=1)(
            lambda text_id: shingle_set(texts[text_id], self._width)
        )
        for text_id, item_id in self.candidates(texts):
            item_shingles = shingle_set(self._items[item_id], self._width)
            n_shared = len(item_shingles & get_text_shingles(text_id))
            if n_shared >= self._needed_shingles[item_id]:
                yield Match(text_id, item_id, n_shared, len(item_shingles))

    def _item_hashes(self) -> Iterator[np.ndarray]:
        for row_slice in iter_slices(
            lengths_to_offsets([len(item) for item in self._items]), SLICE_BYTES
        ):
            item_ids, hashes = Words(self._items[row_slice]).shingles(self._width)
            yield from np.split(
                hashes,
                np.searchsorted(
                    item_ids, np.arange(1, row_slice.stop - row_slice.start)
                ),
            )

    def _partition(self, sketches: dict[int, np.ndarray]) -> _Partition:
        values = np.concatenate(list(sketches.values()))
        item_ids = np.repeat(
            list(sketches), [len(sketch) for sketch in sketches.values()]
        )
        order = values.argsort()
        return _Partition(
            values[order],
            item_ids[order],
            min(self._needed_shingles[item_id] for item_id in sketches),
        )
