"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    struct,
    transform,
    xxhash64,
)

ROW_COLUMN = "row"
ROW_KEY = ["id_key", "text_key"]


def text_or_empty(name: str = "text") -> Column:
    return coalesce(name, lit("")).alias(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside higher-order functions, so it would
    otherwise split a text again for every word, for example.
    """
    return transform(array(value), body)[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested value as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def nulls_last_sort_key(name: str) -> list[Column]:
    """Return struct fields that order rows by a column, nulls last."""
    return [col(name).isNull().alias(f"no_{name}"), col(name)]


def id_hash_bucket(modulus: int) -> Column:
    """Return a document's hash bucket: the CRC-32 of its id as a string, modulo ``modulus``."""
    return crc32(col("doc_id").cast("string")) % modulus


def pack_row() -> Column:
    """Pack all columns into one struct to avoid name collisions with intermediate columns."""
    return struct("*").alias(ROW_COLUMN)


def unpack_rows(df: DataFrame) -> DataFrame:
    return df.select(f"{ROW_COLUMN}.*")


def row_key() -> list[Column]:
    """Return the two non-null :data:`ROW_KEY` columns, which distinguish documents that share an id."""
    return [
        coalesce("doc_id", lit(0)).alias("id_key"),
        xxhash64(text_or_empty(), col("doc_id").isNull()).alias("text_key"),
    ]
