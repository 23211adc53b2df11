"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from claimloom.llm.hamming import hamming_components, build_lsh_masks, build_tile_pairs
from claimloom.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.compare import to_multiset, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    table,
    with_edge_case_rows,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: Iterable[int], radius: int = 3
) -> set[frozenset[int]]:
    clusters = set()
    for fingerprint in set(fingerprints):
        neighbors = {
            cluster
            for cluster in clusters
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= radius
                for member in cluster
            )
        }
        clusters = clusters - neighbors | {frozenset([fingerprint]).union(*neighbors)}
    return clusters


def crowd() -> list[int]:
    """Generate skewed fingerprints.

    The result mixes random values, a chain whose consecutive values differ by one to four bits, and a dense
    cluster around a single value that makes up a third of the total.
    """
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(400)]
    for _ in range(200):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values += [
        values[0] ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(300)
    ]
    return sorted({value - 2**63 for value in values} | {0, 7, -1})


def test_simhash_matches_bitwise_majority_of_shingle_hashes():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "ÄB cd EF",
        "x y z " * 9,
        generate_text(3_000),
    ]:
        assert simhash((text or "").encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("n_buckets", [1, 2, 2**16, 2**16 + 1, 2**30])
def test_fingerprints_within_radius_collide_under_some_lsh_mask(n_buckets):
    rng = random.Random(7)
    masks = build_lsh_masks(3, n_buckets)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert all(2 ** (mask % 2**64).bit_count() >= n_buckets for mask in masks)


def test_components_match_reference_with_small_tiles_and_skewed_buckets(spark):
    members = defaultdict(set)
    for row in hamming_components(
        table(spark, zip(crowd()), fingerprint=pa.int64()), 3, 32, 8
    ).collect():
        members[row.component].add(row.fingerprint)
    assert set(map(frozenset, members.values())) == {
        cluster for cluster in reference_clusters(crowd()) if len(cluster) > 1
    }


def test_tile_pairs_have_bounded_size_and_hamming_weight_difference(spark):
    pairs = build_tile_pairs(
        table(spark, zip(crowd()), fingerprint=pa.int64()), 3, 32, 8
    ).collect()
    weight_diffs = {
        (pair.theirs[0] % 2**64).bit_count() - (pair.ours[0] % 2**64).bit_count()
        for pair in pairs
    }
    assert weight_diffs == {0, 1, 2, 3} and max(len(pair.ours) for pair in pairs) <= 24


def test_labels_clusters_by_min_doc_id_and_keeps_one_row_per_cluster(spark):
    texts = [
        generate_text(2_000, seed) + suffix
        for seed in range(4)
        for suffix in ("", " and more", " OR LESS")
    ]
    rows = [
        *with_edge_case_rows([*texts, generate_text(40_000)]),
        (None, "alone and without a name"),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    component_ids = {
        fingerprint: min(
            (
                doc_id
                for doc_id, text in rows
                if doc_id is not None and fingerprints[text] in cluster
            ),
            default=None,
        )
        for cluster in reference_clusters(fingerprints.values())
        for fingerprint in cluster
    }
    docs = corpus(spark, rows)
    clusters = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert to_multiset(clusters) == to_multiset(
        (doc_id, component_ids[fingerprints[text]]) for doc_id, text in rows
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and to_multiset(
        deduplicated.select("doc_id")
    ) == to_multiset(zip(set(component_ids.values())))
    assert len(set(component_ids.values())) < len(component_ids)
    assert "Exchange" not in get_physical_plan(deduplicated).partition("Window ")[0]


def test_empty_input_has_no_clusters(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []
