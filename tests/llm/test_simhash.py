import random
import re

import numpy as np
import pytest
import xxhash

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from waymark.llm import queries
from waymark.llm.bk_forest import Forest
from waymark.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    simhash_groups,
    find_spanning_links,
)

DOCS_SCHEMA = "doc_id long, text string"
MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def close(a: int, b: int, max_bits: int) -> bool:
    return ((a ^ b) & MASK).bit_count() <= max_bits


def make_clustered_fingerprints(n: int) -> list[int]:
    """Generate clustered fingerprints, skewed so that about a third fall in one cluster."""
    rng = random.Random(n)
    centres = [rng.getrandbits(64) for _ in range(20)]
    flips = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(n)
    )
    values = {
        (centres[0] if i % 3 == 0 else rng.choice(centres)) ^ flip
        for i, flip in enumerate(flips)
    }
    return [value - 2**63 for value in values]


@pytest.mark.parametrize("radius", [0, 4, 40])
def test_bk_forest_radius_search_matches_brute_force_per_bucket(radius):
    fingerprints = np.array(make_clustered_fingerprints(400))
    forest = Forest.grow(fingerprints[::2] % 3, fingerprints[::2])
    batches = forest.within(fingerprints % 4, fingerprints, radius)
    result = [
        pair
        for probes, nodes in batches
        for pair in zip(fingerprints[probes], forest.fingerprints[nodes])
    ]
    fingerprint_list = fingerprints.tolist()
    expected = [
        (a, b)
        for a in fingerprint_list
        for b in fingerprint_list[::2]
        if a % 4 == b % 3 and close(a, b, radius)
    ]
    assert sorted(result) == sorted(expected)


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(1000, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_near_duplicate_fingerprints_share_a_bucket_at_every_corpus_size(
    n_fingerprints, n_masks
):
    masks = build_block_masks(n_fingerprints, 4)
    rng = random.Random(0)
    flips = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)]
    assert len(masks) == n_masks and all(
        any(not mask & flip for mask in masks) for flip in flips
    )


def test_sharding_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(700)
    edges = collect_rows(
        find_spanning_links(
            create_df(spark, zip(fingerprints * 2), "fingerprint long"),
            4,
            shard_nodes=64,
        )
    )
    all_pairs = [
        (a, b) for a in fingerprints for b in fingerprints if a < b and close(a, b, 4)
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_pairs
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    rows = [
        (5, None),
        (2, " \n"),
        (3, "One"),
        (3, "One"),
        (None, "oNE\t"),
        (7, long_text),
        (6, long_text + " more"),
        (3, "Ä b"),
    ]
    docs = create_df(
        spark, [(*row, "own") for row in rows], f"{DOCS_SCHEMA}, fingerprint string"
    )
    result = [
        (doc_id, fingerprint & MASK, group)
        for doc_id, fingerprint, group in collect_rows(simhash_groups(docs))
    ]
    assert_rows_equal(
        result,
        [
            (i, reference_simhash(text), group)
            for (i, text), group in zip(rows, [2, 2, 3, 3, 3, 6, 6, 3])
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs), [(*rows[i], "own") for i in (1, 4, 6, 7)]
    )


def test_keeps_one_copy_of_duplicated_group_representative(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (3, "b"),
        (4, "B"),
        (4, "B"),
        (None, "c"),
        (None, "c"),
        (5, "d"),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_df(spark, rows, DOCS_SCHEMA)),
        [(1, "a"), (3, "b"), (None, "c"), (5, "d")],
    )


def test_empty_table(spark):
    assert simhash_groups(create_df(spark, [], DOCS_SCHEMA)).isEmpty()


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    docs = collect_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    groups = reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if a < b and close(fingerprints[a], fingerprints[b], 4)
        ],
    )
    assert len(set(groups.values())) < len(docs)
    expected = [
        (doc_id, f"{fingerprint:016x}", min(groups[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)
