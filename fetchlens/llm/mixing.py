"""Interleave sources at target weights using Pfair scheduling.

See Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996).
Each source is shuffled and split into blocks of documents, and the mixture is a sequence of slots
holding one block each. For a source with share w, block j (0-based) is released at slot
floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the released block
with the earliest deadline, so every source always stays less than one block from its target share.

The schedule is periodic, so a document's slot can be computed from its position within its source.
Positions are computed over many buckets per source, so no task processes all of a large source.
With quotas, a cycle can be as long as the mixture; :mod:`fetchlens.llm.pfair` builds it in parallel.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from fetchlens.functions.numbers import int_div
from fetchlens.llm.columns import nested_literal, unpack_rows, text_or_empty, pack_row
from fetchlens.llm.pfair import iter_pfair_cycle, build_pfair_slots
from fetchlens.operators.joins import null_safe_join
from fetchlens.session import get_shuffle_partitions
from fetchlens.sources.scratch import materialize

MAX_SOURCES = 1 << 14
# Shares that need a longer cycle are rounded to whole blocks per this many slots. Quotas stay exact.
MAX_CYCLE = 1 << 16
BLOCK_DOCUMENTS = 4

# Cycles of up to this many slots are inlined as a literal in the query plan. Longer ones use a join.
_LITERAL_SLOTS = 1 << 16


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture. The ``None`` key in ``weights`` matches a null source.

    Sources without a positive weight are excluded. The mixture is ``slots`` blocks long, and a
    source that is exhausted early leaves its slots empty. By default, the mixture ends before the
    first empty slot. Integer weights that sum to ``slots`` act as quotas: each source gets exactly
    that many slots.
    """

    weights: Mapping[str | None, float]
    slots: int | None = None
    block_documents: int = BLOCK_DOCUMENTS
    seed: int = 0

    def __post_init__(self):
        if len(self.weights) > MAX_SOURCES:
            raise ValueError(
                f"a mixture has at most {MAX_SOURCES} sources; group them first"
            )
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")
        if self.block_documents < 1:
            raise ValueError("a block needs at least one document")

    def turns(self) -> dict[str | None, int]:
        """Return the number of blocks per cycle for each source, in deadline tie-breaking order."""
        sources = sorted(self.weights, key=lambda source: (source is None, source))
        exact_weights = {
            name: Fraction(str(self.weights[name]))
            for name in sources
            if self.weights[name]
        }
        total_weight = sum(exact_weights.values())
        max_length = (
            max(self.slots, MAX_CYCLE) if total_weight == self.slots else MAX_CYCLE
        )
        cycle_length = min(
            math.lcm(*((w / total_weight).denominator for w in exact_weights.values())),
            max_length,
        )
        return {
            name: max(1, round(cycle_length * w / total_weight))
            for name, w in exact_weights.items()
        }


def tempered_mixture(
    docs: DataFrame, exponent: float = 0.5, block_documents: int = BLOCK_DOCUMENTS
) -> Mixture:
    """Build a temperature-scaled mixture that downsamples large sources without upsampling small ones.

    The corpus size is allocated in proportion to each source's size raised to ``exponent``. Each
    quota is rounded to the nearest block and capped at the size of the source.
    """
    doc_counts = docs.groupBy("source").count().take(MAX_SOURCES + 1)
    block_counts = {source: -(-size // block_documents) for source, size in doc_counts}
    scale = sum(block_counts.values()) / (
        math.fsum(size**exponent for size in block_counts.values()) or 1
    )
    target_blocks = {
        name: max(1, round(scale * size**exponent))
        for name, size in block_counts.items()
    }
    quotas = {
        name: min(size, target_blocks[name]) for name, size in block_counts.items()
    }
    return Mixture(quotas, sum(quotas.values()), block_documents)


def schedule_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``source`` and the slot assignment for each row, without reading the text.

    ``position`` is the 0-based index of the row within its source, ordered by a hash of the ID.
    Rows with the same ID are adjacent, and null IDs sort last. Each ``block`` is assigned a ``slot``
    with ``release <= slot < deadline``, and ``in_mixture`` is true if that slot is within the
    mixture. For excluded sources, ``in_mixture`` is false, and ``target_share`` and the other
    scheduling columns are null.
    """
    df = docs.select("doc_id", "source", monotonically_increasing_id().alias("tie"))
    scheduled, _ = _assign_slots(materialize(df), mixture)
    return scheduled.select(
        "doc_id",
        "source",
        "target_share",
        "position",
        "block",
        "release",
        "deadline",
        "slot",
        "in_mixture",
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows included in the mixture, globally sorted in schedule order."""
    df = docs.select(
        pack_row(), "doc_id", "source", xxhash64(text_or_empty()).alias("tie")
    )
    scheduled, n_slots = _assign_slots(df, mixture)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = int_div(col("slot") * n_partitions, max(n_slots, 1))
    return unpack_rows(
        scheduled.filter("in_mixture")
        .repartitionById(n_partitions, partition_id.cast("int"))
        .sortWithinPartitions("slot", "position")
    )


def _make_slot_assigner(
    spark: SparkSession, turns: Sequence[int]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that derives ``slot`` from ``first_turn``, ``turns``, ``block`` and ``draw``."""
    cycle_length = sum(turns)
    block = col("block")
    blocks_per_cycle = col("turns")
    turn = col("first_turn") + block % blocks_per_cycle
    cycle_start = int_div(block, blocks_per_cycle) * cycle_length
    if cycle_length <= _LITERAL_SLOTS:
        # Slot offsets for one cycle, grouped by source. Each source's offsets start at first_turn.
        source_order = list(iter_pfair_cycle(turns))
        offsets = nested_literal(
            sorted(range(cycle_length), key=source_order.__getitem__), "array<int>"
        )
        return lambda df: df.withColumn("slot", cycle_start + offsets[turn])
    n_tasks = min(get_shuffle_partitions(spark), -(-cycle_length // _LITERAL_SLOTS))
    slot_lookup = materialize(build_pfair_slots(spark, turns, n_tasks))
    # Salt excluded rows with non-matching join keys, since null keys would all go to one partition.
    join_key = coalesce(turn, -1 - pmod(xxhash64("draw"), lit(cycle_length)))
    return lambda df: (
        df.withColumn("turn", join_key)
        .join(slot_lookup, "turn", "left")
        .withColumn("slot", cycle_start + col("offset"))
    )


def _assign_slots(df: DataFrame, mixture: Mixture) -> tuple[DataFrame, int]:
    """Return the rows with scheduling columns added, and the mixture length in slots."""
    turns = mixture.turns()
    cycle_length = sum(turns.values())
    sources = pa.table(
        {
            "source": pa.array(list(turns), pa.string()),
            "turns": pa.array(turns.values(), pa.int64()),
            "first_turn": pa.array([0, *accumulate(turns.values())][:-1], pa.int64()),
        }
    )
    sources = broadcast(df.sparkSession.createDataFrame(sources))
    with_slot = _make_slot_assigner(df.sparkSession, list(turns.values()))
    block = col("block")
    blocks_per_cycle = col("turns")

    weighted = null_safe_join(df, sources, ["source"], "left").fillna(
        {"first_turn": -1}
    )
    positioned, source_sizes = _add_source_position(weighted, mixture.seed)
    n_slots = mixture.slots
    if n_slots is None:
        size = coalesce("size", lit(0))
        first_missing_block = int_div(
            size + mixture.block_documents - 1, mixture.block_documents
        )
        missing_blocks = sources.join(source_sizes, "first_turn", "left").withColumn(
            "block", first_missing_block
        )
        n_slots = (
            with_slot(missing_blocks.withColumn("draw", block))
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )
    blocks = positioned.withColumn(
        "position", when(blocks_per_cycle.isNotNull(), col("position"))
    )
    blocks = blocks.withColumn(
        "block", int_div(col("position"), mixture.block_documents)
    )
    scheduled = with_slot(blocks).withColumns(
        {
            "target_share": try_divide(blocks_per_cycle, lit(cycle_length)),
            "release": int_div(block * cycle_length, blocks_per_cycle),
            "deadline": int_div(
                (block + 1) * cycle_length + blocks_per_cycle - 1, blocks_per_cycle
            ),
            "in_mixture": coalesce(col("slot") < n_slots, lit(False)),
        }
    )
    return scheduled, n_slots


def _add_source_position(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their ``position`` within their source, and each source's ``size``.

    Each bucket (``lane``) is a range of the hash sort key (``draw``), so the result does not depend
    on the number of buckets. Rows with a null ID are hashed on ``tie`` into separate buckets, so
    they are also distributed across tasks.
    """
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucket_keys = ["first_turn", "lane"]
    is_null_id = col("doc_id").isNull()
    sort_key = xxhash64(lit(seed), "doc_id", when(is_null_id, col("tie")))
    bucket = shiftright("draw", 64 - bucket_bits) + when(
        is_null_id, 1 << bucket_bits
    ).otherwise(0)
    bucketed = df.withColumn("draw", sort_key).withColumn("lane", bucket)
    bucket_sizes = materialize(
        bucketed.groupBy(bucket_keys).agg(count("*").alias("size"))
    )
    running_total = F.sum("size").over(Window.partitionBy("first_turn").orderBy("lane"))
    bucket_offsets = bucket_sizes.select(
        *bucket_keys, (running_total - col("size")).alias("lane_start")
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy("draw", "doc_id", "tie")
    )
    positioned = bucketed.join(bucket_offsets, bucket_keys).withColumn(
        "position", col("lane_start") + row_number - 1
    )
    return positioned, bucket_sizes.groupBy("first_turn").agg(
        F.sum("size").alias("size")
    )
