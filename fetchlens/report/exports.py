"""Convert warehouse exports (JSON arrays of objects with string values) to dashboard payloads.

A rate export is rejected entirely if any record is invalid, since a missing group would silently
distort the totals. For session exports, only the malformed records are dropped. Each export is
validated within a single row, so validation requires no shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    inline,
    lit,
    map_contains_key,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from fetchlens.functions.json_text import (
    parse_finite_number,
    parse_integer,
    parse_object_array,
)
from fetchlens.functions.outcomes import OUTCOMES
from fetchlens.report import payloads
from fetchlens.report.segments import with_segment
from fetchlens.sources.schemas import INT, LONG, STRING, build_schema

REJECTION_SCHEMA = build_schema(export_id=LONG, pos=INT, reason=STRING)


class RequiredField(NamedTuple):
    """A key required in every JSON object. If ``parse`` is set, its value must be a valid number."""

    key: str
    column: str
    parse: Callable[[Column], Column] | None = None

    def value(self, item: Column) -> Column:
        return self.parse(item[self.key]) if self.parse else item[self.key]

    def is_usable(self, item: Column) -> Column:
        return (
            self.value(item).isNotNull()
            if self.parse
            else map_contains_key(item, self.key)
        )


def _make_fields(
    names: Iterable[str], parse: Callable[[Column], Column] | None = None
) -> list[RequiredField]:
    return [RequiredField(name, name, parse) for name in names]


RATE_FIELDS = (
    *_make_fields(payloads.DAILY_DIMENSIONS.values()),
    RequiredField("ATTEMPTS", "attempts", parse_integer),
    *(
        RequiredField(outcome.export_key, outcome.pct_column, parse_finite_number)
        for outcome in OUTCOMES
    ),
)
SESSION_FIELDS = (
    *_make_fields(payloads.SESSION_DIMENSIONS.values()),
    *_make_fields(["sessions", "active_sessions"], parse_integer),
    *_make_fields(payloads.SESSION_MEASURES.values(), parse_finite_number),
)


def _with_parsed_items(exports: DataFrame) -> DataFrame:
    return exports.withColumn("items", parse_object_array(col("raw_json")))


def _is_valid_item(item: Column, fields: Sequence[RequiredField]) -> Column:
    return reduce(and_, (field.is_usable(item) for field in fields), item.isNotNull())


def _parse_fields(items: DataFrame, fields: Sequence[RequiredField]) -> DataFrame:
    parsed_cols = [field.value(col("item")).alias(field.column) for field in fields]
    return items.select("export_id", "exported_at", "pos", *parsed_cols)


def _all_rates_valid() -> Column:
    return forall("items", lambda item: _is_valid_item(item, RATE_FIELDS))


def daily_payload_from_exports(exports: DataFrame, rules: DataFrame) -> DataFrame:
    """Build payload rows from valid rate exports, with export metadata and array index ``pos``."""
    valid_items = when(_all_rates_valid(), col("items"))
    items = _with_parsed_items(exports).select(
        "*", posexplode(valid_items).alias("pos", "item")
    )
    rates = with_segment(_parse_fields(items, RATE_FIELDS), rules)
    return rates.select(
        "export_id", "exported_at", "pos", *payloads.daily_payload_columns()
    )


def find_rejected_rate_exports(exports: DataFrame) -> DataFrame:
    """Return each rejected rate export with the ``reason`` and ``pos`` of its first error."""

    def validate_item(item: Column, pos: Column) -> Column:
        reason = when(item.isNull(), "not an object")
        for field in RATE_FIELDS:
            reason = reason.when(
                ~map_contains_key(item, field.key), f"{field.key} is absent"
            )
            if field.parse:
                reason = reason.when(
                    ~field.is_usable(item), f"{field.key} is no usable number"
                )
        return struct(pos.alias("pos"), reason.alias("reason"))

    export_reason = when(col("raw_json").isNull(), "no response").otherwise(
        "no complete JSON array"
    )
    export_error = array(
        struct(lit(None).cast("int").alias("pos"), export_reason.alias("reason"))
    )
    item_errors = F.filter(
        transform("items", validate_item), lambda result: result["reason"].isNotNull()
    )
    first_error = coalesce(F.slice(item_errors, 1, 1), export_error)
    return _with_parsed_items(exports).select("export_id", inline(first_error))


def session_payload_from_exports(exports: DataFrame, rules: DataFrame) -> DataFrame:
    """Build payload rows from valid session records, with export metadata and array index ``pos``."""
    items = _with_parsed_items(exports).select(
        "*", posexplode_outer("items").alias("pos", "item")
    )
    valid_items = items.filter(_is_valid_item(col("item"), SESSION_FIELDS))
    stats = with_segment(_parse_fields(valid_items, SESSION_FIELDS), rules)
    return stats.select(
        "export_id", "exported_at", "pos", *payloads.session_payload_columns()
    )
