"""Pack tokenized documents into as few fixed-length training sequences as possible.

:func:`tokenize_and_chunk` splits only the documents that exceed the sequence length, and
:func:`pack_chunks` assigns the chunks to sequences. Chunks are hash-partitioned into groups of
bounded size, so each group is a representative sample of chunk lengths regardless of sources or
duplicates. Each group is then bin-packed with :mod:`fetchlens.llm.bin_completion`.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fetchlens.llm.batches import (
    Batches,
    to_binary_array,
    list_indices_and_positions,
    rebatch_by_text_size,
)
from fetchlens.llm.bin_completion import complete_bins
from fetchlens.llm.columns import ROW_COLUMN, text_or_empty, pack_row
from fetchlens.llm.token_ids import TOKEN_ID_DTYPE, Encoder
from fetchlens.session import get_shuffle_partitions
from fetchlens.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
PIECES_PER_GROUP = 40_000
MAX_SEARCH_STEPS = 6_000

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "piece_id long, sequence_id long, offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    The first chunk holds the remainder, and an empty text yields a single one-token chunk. Returns
    ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length``, and ``ids`` (token IDs as little-endian uint32). Duplicate rows yield duplicate
    chunks.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    chunk_fn = partial(
        _chunk_batches,
        docs.sparkSession.sparkContext.broadcast(definition),
        capacity,
        end_id,
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(chunk_fn, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    A ``length`` outside the range 1 to ``capacity`` raises an error. Input columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are overwritten. Each group has
    about ``group_pieces`` chunks and uses the best packing found within ``search_steps`` steps.
    """
    length = col("length")
    length_error = raise_error(lit(f"a piece must have a length from 1 to {capacity}"))
    validated = materialize(
        chunks.drop("sequence_id", "offset").select(
            pack_row(),
            monotonically_increasing_id().alias("piece_id"),
            when(length.between(1, capacity), length)
            .otherwise(length_error)
            .alias("length"),
        )
    )
    partial_chunks = validated.filter(length < capacity)
    n_groups = max(1, -(-partial_chunks.count() // group_pieces))

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, search_steps)

    group_id = pmod(xxhash64("piece_id"), lit(n_groups)).cast("int")
    placements = (
        partial_chunks.select("piece_id", "length", group_id.alias("group"))
        .repartitionById(
            min(n_groups, get_shuffle_partitions(chunks.sparkSession)), "group"
        )
        .groupBy("group")
        .applyInArrow(pack, _PLACEMENT_SCHEMA)
    )
    full_chunks = validated.filter(length == capacity).withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0)}
    )
    packed = partial_chunks.join(placements, "piece_id").unionByName(full_chunks)
    return packed.select(f"{ROW_COLUMN}.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch_by_text_size(batches):
        encoder = encoder or Encoder(definition.value)
        encoded = [
            np.append(ids, TOKEN_ID_DTYPE.type(end_id))
            for ids in encoder.encode(batch["text"])
        ]
        token_ids = np.concatenate(encoded, dtype=TOKEN_ID_DTYPE)
        doc_lengths = np.array(list(map(len, encoded)))
        doc_indices, chunk_indices = list_indices_and_positions(
            -(-doc_lengths // capacity)
        )
        ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + chunk_indices * capacity
        lengths = np.minimum(ends, capacity)
        chunk_token_ids = to_binary_array(
            token_ids, np.append(0, np.cumsum(lengths)) * TOKEN_ID_DTYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": chunk_token_ids.cast(pa.binary()),
            }
        )


def _pack_group(group: pa.Table, capacity: int, search_steps: int) -> pa.Table:
    """Pack one group. Each sequence takes its first chunk's ID, so task retries are deterministic."""
    group = group.sort_by("piece_id")
    lengths = group["length"].to_pylist()
    chunk_ids_by_length = defaultdict(list)
    for chunk_id, length in zip(group["piece_id"].to_pylist(), lengths, strict=True):
        chunk_ids_by_length[length].append(chunk_id)
    placements = []
    for bin_lengths in complete_bins(lengths, capacity, search_steps):
        sequence_id = chunk_ids_by_length[bin_lengths[0]][-1]
        offset = 0
        for length in bin_lengths:
            placements.append((chunk_ids_by_length[length].pop(), sequence_id, offset))
            offset += length
    return pa.table(
        list(np.array(placements).T), names=["piece_id", "sequence_id", "offset"]
    )
