"""Cluster 64-bit fingerprints by Hamming distance using multi-index hashing.

See Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Each fingerprint
is split into segments, and each segment is the key of one table. By the pigeonhole principle, two
close fingerprints are within a much smaller distance in at least one segment. It is therefore
enough to probe a small Hamming ball around each segment and verify the full distance of each
candidate. There are no false negatives.

Each table is partitioned into pages by the high bits of its keys, and pages are stored in blocks of
bounded size. Only probes that flip those high bits are shuffled, a whole block at a time; the task
that holds a pair of blocks (a tile) enumerates the rest of each ball. Tiles from skewed pages are
repartitioned evenly. Tasks return a spanning forest of the edges rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
)

from fetchlens.llm.batches import Batches, list_indices_and_positions, split_by_cost
from fetchlens.llm.columns import nested_literal
from fetchlens.operators.components import contract_to_stars
from fetchlens.sources.scratch import materialize

FINGERPRINT_BITS = 64
MAX_DISTANCE = 8
BLOCK_SIZE = 256

# A typical page is at least this many times smaller than a block, so few pages span two blocks.
_PAGES_PER_BLOCK = 4
_MEMBERS_PER_BATCH = 1 << 17
_PAIRS_PER_BATCH = 1 << 19
_EDGES_PER_BATCH = 1 << 19
_EDGE_SCHEMA = "high long, low long"


class _SegmentTable(NamedTuple):
    """A segment of ``width`` bits starting at bit ``shift``, with its search ``radius``."""

    shift: int
    width: int
    radius: int


def choose_segment_count(num_fingerprints: int) -> int:
    """Return 3, or 2 if there are enough fingerprints to overload buckets with 21-bit keys."""
    return 3 if math.log2(max(num_fingerprints, 1)) < FINGERPRINT_BITS / 2.5 else 2


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Map distinct ``fingerprint`` values to ``root``, the minimum of their connected component.

    Roots themselves have no row. ``num_segments`` and ``block_size`` affect only performance.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    if not 2 <= num_segments <= FINGERPRINT_BITS:
        raise ValueError(
            f"there must be 2 to {FINGERPRINT_BITS} segments, not {num_segments}"
        )
    tables = _plan_segment_tables(max_distance, num_segments)
    page_bits = (fingerprints.count() * _PAGES_PER_BLOCK // block_size).bit_length()
    # The low bits of a key identify a bucket (slot) within its page.
    slot_bits = max(0, FINGERPRINT_BITS // num_segments - page_bits)
    blocks = materialize(_build_blocks(fingerprints, tables, slot_bits, block_size))
    tiles = _repartition_skewed_tiles(
        _build_tiles(blocks, tables, slot_bits, max_distance), block_size
    )
    forests = materialize(
        tiles.mapInArrow(
            partial(_tiles_to_forests, max_distance, slot_bits), _EDGE_SCHEMA
        )
    )
    # Small forests overlap, so merging as many as fit in a task saves passes over all edges.
    num_partitions = forests.count() // _EDGES_PER_BATCH + 1
    merged = forests.coalesce(num_partitions).mapInArrow(_merge_forests, _EDGE_SCHEMA)
    return contract_to_stars(merged).toDF("fingerprint", "root")


def hamming_sphere(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with exactly ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)
    ]


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        mask
        for distance in range(radius + 1)
        for mask in hamming_sphere(width, distance)
    ]


def _plan_segment_tables(max_distance: int, num_segments: int) -> list[_SegmentTable]:
    """Choose segments and radii so that any pair within ``max_distance`` matches in some table."""
    widths = [
        (FINGERPRINT_BITS + num_segments - 1 - index) // num_segments
        for index in range(num_segments)
    ]
    return [
        _SegmentTable(
            sum(widths[:index]), width, (max_distance - index) // num_segments
        )
        for index, width in enumerate(widths[: max_distance + 1])
    ]


def _build_blocks(
    fingerprints: DataFrame,
    tables: list[_SegmentTable],
    slot_bits: int,
    block_size: int,
) -> DataFrame:
    """Split every table's pages into blocks. Range partitioning spreads skewed pages across tasks."""
    keys = [
        shiftrightunsigned("fingerprint", table.shift).bitwiseAND(
            (1 << table.width) - 1
        )
        for table in tables
    ]
    sort_columns = ["segment", "key", "fingerprint"]
    return (
        fingerprints.select(
            "fingerprint", posexplode(array(*keys)).alias("segment", "key")
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("place", monotonically_increasing_id())
        .withColumn("page", shiftright("key", slot_bits))
        .groupBy("segment", "page", expr(f"place div {block_size}").alias("block"))
        .agg(
            collect_list("fingerprint").alias("members"),
            F.min("fingerprint").alias("lowest"),
            bit_and("fingerprint").alias("set_in_all"),
            bit_or("fingerprint").alias("set_in_any"),
        )
        .drop("block")
    )


def _build_tiles(
    blocks: DataFrame, tables: list[_SegmentTable], slot_bits: int, max_distance: int
) -> DataFrame:
    """Return each candidate block pair once, with the ``radius`` remaining for the slot bits."""
    segment = col("probe.segment")
    shifts, _, radii = (
        nested_literal(values, "array<int>") for values in zip(*tables, strict=True)
    )
    balls = [hamming_ball(table.width - slot_bits, table.radius) for table in tables]
    flip_masks = nested_literal(balls, "array<array<long>>")[col("segment")]
    probes = (
        blocks.withColumn("flip", explode(flip_masks))
        .withColumn("sought", col("page").bitwiseXOR(col("flip")))
        .filter(col("sought") >= col("page"))
        .alias("probe")
    )

    def exclusive_bits(set_side: str, unset_side: str) -> Column:
        return col(f"{set_side}.set_in_all").bitwiseAND(
            bitwise_not(f"{unset_side}.set_in_any")
        )

    # Count the bits in which every member of one block differs from every member of the other.
    distance_lower_bound = bit_count(
        exclusive_bits("probe", "found").bitwiseOR(exclusive_bits("found", "probe"))
    )
    probe_min = col("probe.lowest")
    found_min = col("found.lowest")
    is_canonical_pair = (
        (col("flip") != 0)
        | (probe_min < found_min)
        | ((probe_min == found_min) & (size("found.members") > 1))
    )
    join_conditions = [
        segment == col("found.segment"),
        col("sought") == col("found.page"),
        is_canonical_pair,
        distance_lower_bound <= max_distance,
    ]
    return probes.join(blocks.alias("found"), join_conditions).select(
        col("probe.members").alias("left"),
        col("found.members").alias("right"),
        shifts[segment].alias("shift"),
        (radii[segment] - bit_count("flip")).alias("radius"),
    )


def _repartition_skewed_tiles(tiles: DataFrame, block_size: int) -> DataFrame:
    """Repartition tiles with a full block, which only skewed pages produce. Others are not shuffled."""
    is_skewed = greatest(size("left"), size("right")) == block_size
    return (
        tiles.filter(is_skewed)
        .repartition("left", "right")
        .union(tiles.filter(~is_skewed))
    )


def _tiles_to_forests(
    max_distance: int, slot_bits: int, tiles: Batches
) -> Iterator[pa.RecordBatch]:
    return _spanning_forests(_find_verified_edges(max_distance, slot_bits, tiles))


def _merge_forests(forests: Batches) -> Iterator[pa.RecordBatch]:
    return _spanning_forests(np.stack(batch.columns) for batch in forests)


def _spanning_forests(edge_batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    pending, num_edges = [], 0
    for edges in edge_batches:
        pending.append(_star_forest(edges))
        num_edges += pending[-1].shape[1]
        if num_edges > _EDGES_PER_BATCH:
            yield _forests_to_batch(pending)
            pending, num_edges = [], 0
    if pending:
        yield _forests_to_batch(pending)


def _forests_to_batch(forests: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(_star_forest(np.hstack(forests))), names=["high", "low"]
    )


def _find_verified_edges(
    max_distance: int, slot_bits: int, tiles: Batches
) -> Iterator[np.ndarray]:
    for batch in tiles:
        member_counts = sum(
            batch[side].value_lengths().to_numpy() for side in ("left", "right")
        )
        for start, end in split_by_cost(member_counts, _MEMBERS_PER_BATCH):
            for left, right in _find_candidate_pairs(batch[start:end], slot_bits):
                distances = np.bitwise_count((left ^ right).view(np.uint64))
                match_indices = np.flatnonzero(
                    (distances <= max_distance) & (distances > 0)
                )
                if len(match_indices):
                    yield np.stack([left[match_indices], right[match_indices]])


def _find_candidate_pairs(
    tiles: pa.RecordBatch, slot_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each left member with the right members of its tile whose slot is within the radius."""
    (left, left_keys), (right, right_keys) = (
        _sort_members_by_slot(tiles, side, slot_bits) for side in ("left", "right")
    )
    radii = tiles["radius"].to_numpy()
    for distance in range(radii.max() + 1):
        within_radius = radii[left_keys >> slot_bits] >= distance
        left = left[within_radius]
        left_keys = left_keys[within_radius]
        for flip_mask in hamming_sphere(slot_bits, distance):
            match_starts = right_keys.searchsorted(left_keys ^ flip_mask)
            match_counts = (
                right_keys.searchsorted(left_keys ^ flip_mask, "right") - match_starts
            )
            for start, end in split_by_cost(match_counts, _PAIRS_PER_BATCH):
                left_indices, offsets = list_indices_and_positions(
                    match_counts[start:end]
                )
                yield left[start:end][left_indices], right[
                    match_starts[start:end][left_indices] + offsets
                ]


def _sort_members_by_slot(
    tiles: pa.RecordBatch, side: str, slot_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one side's members and keys, sorted by key (tile index in the high bits, then slot)."""
    members = tiles[side].flatten().to_numpy()
    tile_indices = np.repeat(
        np.arange(len(tiles)), tiles[side].value_lengths().to_numpy()
    )
    slots = (members >> tiles["shift"].to_numpy()[tile_indices]) & (
        (1 << slot_bits) - 1
    )
    keys = (tile_indices << slot_bits) | slots
    order = keys.argsort()
    return members[order], keys[order]


def _star_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[roots[is_leaf]]])
