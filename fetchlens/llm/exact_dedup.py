"""Exact deduplication that resolves frequent texts before the shuffle to avoid skew.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts form one group. Each group keeps the row with the most code points, then the smallest id. If
several rows tie on both, exactly one is kept.

A Misra-Gries summary finds candidate heavy digests, and a second pass over the digests computes
their exact counts and the row to keep. The result is broadcast, so these groups are resolved
map-side. Only the remaining digests are shuffled, and each covers at most a small fraction of rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
)

from fetchlens.llm.columns import (
    unpack_rows,
    nulls_last_sort_key,
    text_or_empty,
    pack_row,
)
from fetchlens.llm.heavy_keys import aggregate_heavy_keys
from fetchlens.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
_DIGEST_COLUMN = "text_sha256"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    sort_key = _dedup_sort_key().withField("row_number", monotonically_increasing_id())
    digests = materialize(docs.select(_text_digest(), sort_key.alias("rank")))
    heavy_keys = aggregate_heavy_keys(digests, _DIGEST_COLUMN, "rank")
    digest_window = Window.partitionBy(_DIGEST_COLUMN)
    non_heavy_df = digests.join(heavy_keys, _DIGEST_COLUMN, "anti").withColumns(
        {
            "group_size": count("*").over(digest_window),
            "winner": F.min("rank").over(digest_window),
        }
    )
    return non_heavy_df.unionByName(digests.join(heavy_keys, _DIGEST_COLUMN)).select(
        "rank.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("rank") == col("winner")).alias("kept"),
        _DIGEST_COLUMN,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per duplicate group. Duplicates of heavy digests are filtered out map-side."""
    key_columns = [_text_digest(), _dedup_sort_key().alias("rank")]
    heavy_keys = aggregate_heavy_keys(
        materialize(docs.select(*key_columns)), _DIGEST_COLUMN, "rank"
    )
    row_number = F.row_number().over(Window.partitionBy(_DIGEST_COLUMN).orderBy("rank"))
    return unpack_rows(
        docs.select(pack_row(), *key_columns)
        .join(heavy_keys, _DIGEST_COLUMN, "left")
        .filter(col("winner").isNull() | (col("rank") == col("winner")))
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )


def _text_digest() -> Column:
    normalized = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )
    return sha2(normalized, 256).alias(_DIGEST_COLUMN)


def _dedup_sort_key() -> Column:
    return struct(
        (-length(text_or_empty())).alias("longest_first"),
        *nulls_last_sort_key("doc_id")
    )
