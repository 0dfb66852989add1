"""Combine the event log and historical exports into a single history of daily counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct, trunc

from fetchlens.functions.json_text import parse_date
from fetchlens.functions.numbers import total
from fetchlens.functions.outcomes import COUNT_COLUMNS
from fetchlens.jobs.export_history import (
    DAILY_GROUP_KEY,
    REJECTED_EXPORTS_TABLE,
    get_latest_snapshots,
)
from fetchlens.jobs.side_by_side import run_concurrently
from fetchlens.report.exports import find_rejected_rate_exports
from fetchlens.report.payloads import (
    DAILY_COUNT_COLUMNS,
    DAILY_PAYLOAD_SCHEMA,
    daily_payload_columns,
    overall_success_pct,
)
from fetchlens.report.rates import compute_daily_outcome_rates
from fetchlens.report.segments import with_segment
from fetchlens.sources.schemas import LONG, STRING, build_schema
from fetchlens.sources.scratch import materialized
from fetchlens.sources.store import TimePartitioning, Store, Table

OUTCOME_HISTORY_TABLE = Table(
    "outcome_history",
    build_schema(DAILY_PAYLOAD_SCHEMA, origin=STRING),
    period=TimePartitioning("dt", "month"),
)
REJECTED_ROWS_TABLE = Table(
    "set_aside_rows",
    build_schema(
        **dict.fromkeys(DAILY_GROUP_KEY, STRING), export_id=LONG, reason=STRING
    ),
)


def build_outcome_history(
    events: DataFrame, exports: DataFrame, rules: DataFrame, output_root: str
) -> DataFrame:
    """Overwrite the history in ``output_root``, and return it.

    Each row's ``origin`` is ``log`` or ``export``. The log takes precedence when both contain a
    group. Rejected exports and rows with invalid dates are recorded in the same commit.
    """
    store = Store(events.sparkSession, output_root)
    log_counts = with_segment(compute_daily_outcome_rates(events), rules).select(
        *daily_payload_columns()
    )
    parsed_date = parse_date(col("dt"))
    has_invalid_date = col("dt").isNotNull() & parsed_date.isNull()
    snapshot = struct(*DAILY_COUNT_COLUMNS, "seg", "origin")
    with materialized(get_latest_snapshots(exports, rules)) as export_snapshots:
        valid_snapshots = (
            export_snapshots.filter(~has_invalid_date)
            .withColumn("dt", parsed_date)
            .select(*DAILY_PAYLOAD_SCHEMA.names)
        )
        history = (
            log_counts.withColumn("origin", lit("log"))
            .unionByName(valid_snapshots.withColumn("origin", lit("export")))
            .groupBy(*DAILY_GROUP_KEY)
            .agg(max_by(snapshot, col("origin") == "log").alias("statement"))
            .select(*DAILY_GROUP_KEY, "statement.*")
        )
        rejected_rows = export_snapshots.filter(has_invalid_date).withColumn(
            "reason", lit("dt is no real date")
        )
        run_concurrently(
            store.spark,
            lambda: store.replace(OUTCOME_HISTORY_TABLE, history),
            lambda: store.replace(REJECTED_ROWS_TABLE, rejected_rows),
            lambda: store.replace(
                REJECTED_EXPORTS_TABLE, find_rejected_rate_exports(exports)
            ),
        )
    store.commit()
    store.expire()
    return store.read(OUTCOME_HISTORY_TABLE)


def monthly_trend(history: DataFrame) -> DataFrame:
    """Aggregate the history by month, segment and origin."""
    sums = (
        total(column).alias(alias)
        for column, alias in zip(DAILY_COUNT_COLUMNS, COUNT_COLUMNS, strict=True)
    )
    return (
        history.groupBy(trunc("dt", "month").alias("month_start"), "seg", "origin")
        .agg(count("*").alias("daily_rows"), *sums)
        .withColumn(
            "success_pct", overall_success_pct(col("successes"), col("attempts"))
        )
    )
