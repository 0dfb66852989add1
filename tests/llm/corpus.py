"""Test data for the corpus tests. All texts, URLs and labels are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_TYPES = {"doc_id": pa.int64(), "page_id": pa.int64(), "toxic": pa.int32()}

# Names that collide with the operators' temporary or output columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rank",
    "place",
    "winner",
    "kept",
    "copy",
    "id_key",
    "text_key",
    "text_sha256",
    "votes",
    "fingerprint",
    "first",
    "slot",
    "position",
    "block",
    "lane",
    "length",
    "offset",
    "ids",
    "score",
    "n_words",
    "hits",
    "word",
    "held_out",
    "token",
    "toxic",
    "host",
    "digest",
    "payload",
    "a.b c",
)


def table(spark: SparkSession, rows: Iterable[tuple], *names: str) -> DataFrame:
    names = names or ("doc_id", "text")
    schema = pa.schema({name: _TYPES.get(name, pa.string()) for name in names})
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def prose(seed: int, words: int = 120) -> str:
    """Generate lines of natural-looking sentences. Different seeds share no phrases."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "in", "is", "it"])
        return "".join(
            rng.choices(["ba", "ne", "tor", "li", "mus", "ka", "dre", "po", "wé"], k=3)
        )

    sentences = [
        " ".join(random_word() for _ in range(10)).capitalize()
        for _ in range(words // 10)
    ]
    return "".join(
        sentence + (". ", ". ", ".\n")[i % 3] for i, sentence in enumerate(sentences)
    ).strip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null and duplicate ids, duplicate rows, and null, blank, unusual and long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (None, None),
        (None, prose(900)),
        (903, prose(901)),
        (903, prose(901)),
        (903, prose(902)),
        (-904, "One"),
        (905, "ÄB\u00a0Cd \u2003 İx \u212a\x00y \U0001f600\x1c\x85 z\r\n z\r\n"),
        (906, prose(903, 30_000)),
        (907, "x" * 70_000),
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
