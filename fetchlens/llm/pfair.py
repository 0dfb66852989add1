"""Compute one cycle of an earliest-deadline-first Pfair schedule, sequentially or by slot range.

The only state a range needs is the set of blocks pending at its start. The queue size at any slot
depends only on the source weights, and a block due after the end of a range is scheduled in that
range only when no other block is pending. A small summary of each range therefore determines what
carries over to the next, so tasks can schedule all ranges in parallel and get the same result as a
sequential pass.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, islice, pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from fetchlens.llm.batches import Batches

_SLOTS_PER_BATCH = 1 << 16

# (deadline, source, turn); tuple ordering defines the scheduling priority.
_Block = tuple[int, int, int]


def iter_pfair_cycle(turns: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield ``(source, turn index)`` for each slot of a cycle, given the ``turns`` per source."""
    return _schedule_earliest_deadline_first(turns, range(sum(turns)), [])


def build_pfair_slots(
    spark: SparkSession, turns: Sequence[int], num_tasks: int
) -> DataFrame:
    """Return :func:`iter_pfair_cycle` as a DataFrame of each ``turn`` and its slot ``offset``.

    Turns are numbered consecutively, source by source. Only a few values per task and source are
    collected to the driver, regardless of the cycle length.
    """
    bounds = (task * sum(turns) // num_tasks for task in range(num_tasks + 1))
    ranges = [range(start, stop) for start, stop in pairwise(bounds)]
    range_ids = spark.range(num_tasks, numPartitions=num_tasks)
    summaries = range_ids.mapInArrow(
        partial(_summarize_ranges, turns, ranges),
        "id long, late array<long>, fewest array<long>",
    )
    waiting = _iter_waiting_sources(turns, ranges, summaries.toArrow().sort_by("id"))
    waiting = spark.sparkContext.broadcast(
        [pa.array(sources, pa.int32()) for sources in waiting]
    )
    return range_ids.mapInArrow(
        partial(_schedule_ranges, turns, ranges, waiting), "turn long, offset long"
    )


def _make_block(
    turns: Sequence[int], cycle_length: int, source: int, turn: int
) -> _Block:
    return -(-(turn + 1) * cycle_length // turns[source]), source, turn


def _get_open_blocks(
    turns: Sequence[int], slot: int, sources: Iterable[int]
) -> list[_Block]:
    """Return each source's block that is released before ``slot`` and due after it."""
    cycle_length = sum(turns)
    return [
        _make_block(turns, cycle_length, source, slot * turns[source] // cycle_length)
        for source in sources
    ]


def _count_released_before(turns: Sequence[int], slot: int) -> list[int]:
    cycle_length = sum(turns)
    return [-(-slot * count // cycle_length) for count in turns]


def _iter_releases(turns: Sequence[int], slots: range) -> Iterator[list[_Block]]:
    """Yield the blocks released at each slot in ``slots``."""
    cycle_length = sum(turns)
    first_turns = enumerate(_count_released_before(turns, slots.start))
    release_queue = sorted(
        (turn * cycle_length // turns[source], source, turn)
        for source, turn in first_turns
    )
    for slot in slots:
        blocks = []
        while release_queue[0][0] <= slot:
            _, source, turn = release_queue[0]
            heapq.heapreplace(
                release_queue,
                ((turn + 1) * cycle_length // turns[source], source, turn + 1),
            )
            blocks.append(_make_block(turns, cycle_length, source, turn))
        yield blocks


def _schedule_earliest_deadline_first(
    turns: Sequence[int], slots: range, waiting_sources: Iterable[int]
) -> Iterator[tuple[int, int]]:
    ready_queue = sorted(_get_open_blocks(turns, slots.start, waiting_sources))
    for blocks in _iter_releases(turns, slots):
        for block in blocks:
            heapq.heappush(ready_queue, block)
        yield heapq.heappop(ready_queue)[1:]


def _summarize_ranges(
    turns: Sequence[int], ranges: list[range], ids: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield a summary of each range, used to compute which blocks carry over to the next.

    ``late`` lists the sources of the blocks due after the range, in release order. ``fewest``
    holds the minimum queue size before, between and after those releases.
    """
    list_type = pa.list_(pa.int64())
    for index in (range_id for batch in ids for range_id in batch["id"].to_pylist()):
        slots = ranges[index]
        queue_size = sum(_count_released_before(turns, slots.start)) - slots.start
        late_sources, min_queue_sizes = [], [queue_size]
        for blocks in _iter_releases(turns, slots):
            for deadline, source, _ in blocks:
                queue_size += 1
                if deadline > slots.stop:
                    late_sources.append(source)
                    min_queue_sizes.append(queue_size)
            queue_size -= 1
            min_queue_sizes[-1] = min(min_queue_sizes[-1], queue_size)
        yield pa.record_batch(
            {
                "id": [index],
                "late": pa.array([late_sources], list_type),
                "fewest": [min_queue_sizes],
            }
        )


def _iter_waiting_sources(
    turns: Sequence[int], ranges: list[range], summaries: pa.Table
) -> Iterator[list[int]]:
    """Yield the sources that have a pending block at the start of each range."""
    ready_queue = []
    for slots, late_sources, min_queue_sizes in zip(
        ranges, summaries["late"], summaries["fewest"], strict=True
    ):
        yield [source for _, source, _ in ready_queue]
        ready_queue = sorted(block for block in ready_queue if block[0] > slots.stop)
        arrivals = [None, *_get_open_blocks(turns, slots.stop, late_sources.as_py())]
        for block, capacity in zip(arrivals, min_queue_sizes.as_py(), strict=True):
            if block:
                heapq.heappush(ready_queue, block)
            while len(ready_queue) > capacity:
                heapq.heappop(ready_queue)


def _schedule_ranges(
    turns: Sequence[int], ranges: list[range], waiting: Broadcast, ids: Batches
) -> Iterator[pa.RecordBatch]:
    first_turn_ids = [0, *accumulate(turns)]
    for index in (range_id for batch in ids for range_id in batch["id"].to_pylist()):
        schedule = _schedule_earliest_deadline_first(
            turns, ranges[index], waiting.value[index].to_pylist()
        )
        for start in ranges[index][::_SLOTS_PER_BATCH]:
            turn_ids = [
                first_turn_ids[source] + turn
                for source, turn in islice(schedule, _SLOTS_PER_BATCH)
            ]
            yield pa.record_batch(
                {"turn": turn_ids, "offset": range(start, start + len(turn_ids))}
            )
