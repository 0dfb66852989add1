import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from fetchlens.llm import queries
from fetchlens.llm.bin_completion import best_fit_decreasing, complete_bins
from fetchlens.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from fetchlens.llm.token_ids import Encoder
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    add_conflicting_columns,
)


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.default_tokenizer_file())


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def validate_and_group_sequences(chunks: list, capacity: int) -> dict[int, list]:
    """Group chunks by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *starts, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == starts
        assert end <= capacity
    return sequences


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted((*bin_loads[:i], load + size, *bin_loads[i + 1 :])))
            for bin_loads in states
            for i, load in enumerate((*bin_loads, 0))
            if load + size <= capacity
        }
    return min(map(len, states))


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 30), (6, 15), (4, 18)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(12))]
        bins = complete_bins(sizes, 30, max_steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes)
        assert all(sum(bin_items) <= 30 for bin_items in bins)
        assert len(bins) == optimal_bin_count(sizes, 30)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert num_improved >= 5


def test_bin_completion_returns_incumbent_when_step_budget_is_exhausted():
    sizes = [3, 3, 2, 2, 2, 2]
    assert complete_bins(sizes, 7, max_steps=0) == [(3, 3), (2, 2, 2), (2,)]
    assert complete_bins(sizes * 500, 7, max_steps=10) == [(3, 2, 2)] * 1000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = (
        Path(queries.default_tokenizer_file())
        .with_name(name)
        .read_text(encoding="utf-8")
    )
    rng = random.Random(3)
    parts = [
        *" \n\t\r\x1c\x85\u00a0\u2003'sdA1٣.é語\U0001f600\x00",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    code_points = [
        code for code in range(0, 0x33500, 7) if not 0xD800 <= code <= 0xDFFF
    ]
    texts += [f"a{chr(code)}'s {chr(code)}1" for code in code_points] + [
        "a" + " " * 5000 + "b"
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(tokenizer_json).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in actual] == [
        encoding.ids for encoding in expected
    ]


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(spark):
    rows = [
        (doc_id, prose(doc_id, 10 * (doc_id % 5))) for doc_id in range(150)
    ] + make_edge_case_documents()
    rows += [(-num_words, " the" * num_words) for num_words in (62, 63, 64, 127)]
    chunks_df = tokenize_and_chunk(
        add_conflicting_columns(table(spark, rows)),
        queries.default_tokenizer_file(),
        64,
    )
    conflicting_df = chunks_df.withColumns(
        dict.fromkeys(["piece_id", "row", "offset"], chunks_df.start)
    )
    packed_df = pack_chunks(conflicting_df, 64, group_pieces=50)
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(reference_chunks(rows, 64))
    expected = {
        sequence_id: b"".join(chunk.ids for chunk in sequence_chunks)
        for sequence_id, sequence_chunks in validate_and_group_sequences(
            actual, 64
        ).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_packed_sequence_count_is_near_lower_bound(spark, medium_data):
    rows = queries.read_documents(spark, medium_data).select("doc_id", "text").collect()
    actual = queries.packed_sequences(spark, medium_data).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(rows, 1024)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        len(validate_and_group_sequences(actual, 1024))
        < 1.005 * sum(row.length for row in actual) / 1024
    )


@pytest.mark.parametrize("length", ["0", "9", "CAST(NULL AS INT)"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(PySparkException, match="length from 1 to 8"):
        pack_chunks(spark.sql(f"SELECT {length} AS length"), 8)


def test_handles_empty_input(spark):
    chunks_df = tokenize_and_chunk(table(spark, []), queries.default_tokenizer_file())
    assert pack_chunks(chunks_df).isEmpty()
