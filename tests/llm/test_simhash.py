import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fetchlens.llm.hamming_index import cluster_fingerprints, choose_segment_count
from fetchlens.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicates,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    add_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def brute_force_connected_components(
    fingerprints: np.ndarray, max_distance: int
) -> dict[int, int]:
    adjacency = (
        np.bitwise_count(
            np.bitwise_xor.outer(fingerprints, fingerprints).view(np.uint64)
        )
        <= max_distance
    )
    roots, previous_roots = fingerprints, None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots
        roots = np.where(adjacency, roots, roots.max()).min(axis=1)
    return dict(zip(fingerprints.tolist(), roots.tolist(), strict=True))


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    """Return documents and their edited copies, grouped by expected near-duplicate cluster."""
    rng = random.Random(2)
    rows = make_edge_case_documents()
    for doc_id in range(150):
        words = prose(doc_id % 30, 400).split(" ")
        for _ in range(doc_id // 30):
            words[rng.randrange(len(words))] = "EDITED"
        rows.append((doc_id, " ".join(words)))
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = brute_force_connected_components(np.array(fingerprints, np.uint64), 4)
    rows_by_root = {}
    for row, fingerprint in zip(rows, fingerprints, strict=True):
        rows_by_root.setdefault(roots[fingerprint], []).append(row)
    assert len(rows_by_root) < len(set(fingerprints)) - 20
    return list(rows_by_root.values())


def smallest_id(group: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_near_duplicate_groups_match_brute_force(spark, groups):
    expected = [
        (doc_id, f"{reference_simhash(text):016x}", smallest_id(group))
        for group in groups
        for doc_id, text in group
    ]
    docs = add_conflicting_columns(
        table(spark, [row for group in groups for row in group])
    )
    assert Counter(find_near_duplicates(docs).collect()) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, groups):
    docs = add_conflicting_columns(
        table(spark, [row for group in groups for row in group])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        map(smallest_id, groups)
    )


def test_bit_counts_do_not_overflow_on_long_text():
    text = "same " * 70_000 + prose(1, 2_000)
    assert compute_simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "segments", "block_size"),
    [
        (4, 3, 256),
        (4, 2, 8),
        (3, 3, 8),
        (1, 3, 2),
        (7, 3, 64),
        (4, 2, 10_000),
        (4, 8, 4),
    ],
)
def test_clustering_matches_brute_force_on_chains_and_skewed_buckets(
    spark, distance, segments, block_size
):
    rng = random.Random(distance)

    def flip_random_bits(
        value: int, num_bits: int, positions: range = range(64)
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    center = rng.getrandbits(64)
    values = [0, 2**63, 2**64 - 1]
    values += [
        flip_random_bits(center, rng.randrange(12), range(34, 64)) for _ in range(400)
    ]
    for num_bits in [distance, distance + 1] * 300:
        values += [
            original := rng.getrandbits(64),
            flip_random_bits(original, num_bits),
        ]
    for _ in range(12):
        values.append(flip_random_bits(values[-1], distance))
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    expected = {
        pair
        for pair in brute_force_connected_components(fingerprints, distance).items()
        if pair[0] != pair[1]
    }
    assert sorted(
        cluster_fingerprints(fingerprints_df, distance, segments, block_size).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("segments", [2, 3])
def test_finds_injected_near_duplicates_across_many_full_pages(spark, segments):
    rng = np.random.default_rng(segments)
    originals = rng.integers(-(2**63), 2**63, 200_000)
    bit_positions = rng.permuted(np.tile(np.arange(64), (6_000, 1)), axis=1)
    near_duplicates = originals[:3_000] ^ np.bitwise_or.reduce(
        1 << bit_positions[:3_000, :4], axis=1
    )
    non_duplicates = originals[3_000:6_000] ^ np.bitwise_or.reduce(
        1 << bit_positions[3_000:, :5], axis=1
    )
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.hstack([originals, near_duplicates, non_duplicates])}
        )
    )
    expected = zip(
        np.maximum(originals[:3_000], near_duplicates),
        np.minimum(originals[:3_000], near_duplicates),
    )
    assert sorted(
        cluster_fingerprints(fingerprints_df, 4, segments).collect()
    ) == sorted(expected)


def test_segment_count_decreases_with_corpus_size():
    assert [choose_segment_count(size) for size in (0, 10**7, 10**8, 10**11)] == [
        3,
        3,
        2,
        2,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()
