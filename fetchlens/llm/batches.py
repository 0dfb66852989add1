"""Vectorized helpers for processing Arrow batches of text within a task, in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Sentinel token appended to every text. It cannot collide with a real word.
END_TOKEN = ""

_TEXT_BYTES_PER_BATCH = 1 << 21


def split_by_cost(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``costs`` into index ranges whose sum exceeds ``limit`` by less than their last cost."""
    chunk_ids = (np.cumsum(costs, dtype=np.int64) - costs) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(costs)])


def rebatch_by_text_size(
    batches: Batches, max_bytes: int = _TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_bytes`` of ``text`` each, without splitting any text."""
    for batch in batches:
        for start, end in split_by_cost(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def to_bytes_array(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python ``bytes``; twenty times faster than ``to_pylist``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_indices_and_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened element's parent list index and position in it."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(sizes) - sizes)[parent_indices],
    )


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts; ``codes`` are indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text. Assumes that every text has at least one token."""
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes)


def split_tokens(texts: pa.Array) -> Tokens:
    """Tokenize each text on ASCII whitespace, and append :data:`END_TOKEN`."""
    space, end_token = (pa.scalar(text, texts.type) for text in (" ", END_TOKEN))
    terminated_texts = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts, end_token, space)
    )
    token_lists = pc.ascii_split_whitespace(terminated_texts)
    encoded = token_lists.flatten().dictionary_encode()
    sizes = token_lists.value_lengths().to_numpy().astype(np.int64)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), sizes)
