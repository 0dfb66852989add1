"""Near-duplicate detection with SimHash fingerprints.

Text is ASCII-lowercased and split into words on ASCII whitespace. Each shingle of
``shingle_words`` words is joined with spaces and hashed with XXH64; a shorter text forms a single
shingle. A fingerprint bit is set if it is set in more than half of the hashes, so a text with no
words has fingerprint zero. Documents are linked if the Hamming distance between their fingerprints
is at most ``max_distance``, and each connected component forms a group.

Fingerprints are deduplicated before the search, so identical copies add no search cost.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, lpad, row_number, struct
from xxhash import xxh64_intdigest

from fetchlens.llm.batches import Batches, rebatch_by_text_size
from fetchlens.llm.columns import (
    ROW_KEY,
    unpack_rows,
    row_key,
    nulls_last_sort_key,
    text_or_empty,
    pack_row,
)
from fetchlens.llm.hamming_index import (
    FINGERPRINT_BITS,
    cluster_fingerprints,
    choose_segment_count,
)
from fetchlens.llm.heavy_keys import skew_aware_join
from fetchlens.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the group, and is null only if all its ids are null.
    """
    fingerprints = _compute_fingerprints(docs, [col("doc_id")], shingle_words)
    members = _group_fingerprints(fingerprints, col("doc_id"), max_distance)
    groups = materialize(
        members.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    components = materialize(
        skew_aware_join(members, groups, "root").select("fingerprint", "component_id")
    )
    return skew_aware_join(fingerprints, components, "fingerprint").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group, breaking ties by text hash."""
    fingerprints = _compute_fingerprints(
        docs, [col("doc_id"), *row_key()], shingle_words
    )
    members = _group_fingerprints(
        fingerprints, struct(*nulls_last_sort_key("doc_id"), *ROW_KEY), max_distance
    )
    canonical_keys = (
        members.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    return unpack_rows(
        docs.select(pack_row(), *row_key())
        .withColumn(
            "copy", row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
        )
        .filter(col("copy") == 1)
        .join(canonical_keys, ROW_KEY)
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _compute_fingerprints(
    docs: DataFrame, keys: list[Column], shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    schema = docs.select(*keys, lit(0).cast("long").alias("fingerprint")).schema
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    return materialize(
        docs.select(*keys, text_or_empty()).mapInArrow(fingerprint_fn, schema)
    )


def _fingerprint_batches(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _group_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint, its group ``root`` and minimum ``sort_key`` as ``first``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = cluster_fingerprints(
        distinct_fingerprints,
        max_distance,
        choose_segment_count(distinct_fingerprints.count()),
    )
    members = distinct_fingerprints.join(roots, "fingerprint", "left")
    return materialize(members.withColumn("root", coalesce("root", "fingerprint")))
