"""Merge overlapping rate exports into a daily count history with each group's latest snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from fetchlens.report.exports import REJECTION_SCHEMA, daily_payload_from_exports
from fetchlens.report.payloads import DAILY_COUNT_COLUMNS, DAILY_DIMENSIONS
from fetchlens.sources.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from fetchlens.sources.scratch import materialized
from fetchlens.sources.store import TimePartitioning, Store, Table

DAILY_GROUP_KEY = tuple(DAILY_DIMENSIONS)
# Ordered so that the max of a struct of these columns is the group's latest snapshot.
_SNAPSHOT_COLUMNS = ("exported_at", "export_id", "pos", *DAILY_COUNT_COLUMNS, "seg")

DAILY_HISTORY_TABLE = Table(
    "daily_history",
    build_schema(
        **dict.fromkeys(DAILY_GROUP_KEY, STRING),
        **dict.fromkeys(DAILY_COUNT_COLUMNS, LONG),
        seg=STRING,
        export_id=LONG,
        versions=LONG,
        exported_at=TIMESTAMP_NTZ,
        pos=INT,
    ),
    period=TimePartitioning("dt", "month"),
)
# ``versions`` is a sum, so an export must never be merged twice.
MERGED_EXPORTS_TABLE = Table("merged_exports", build_schema(export_id=LONG))
REJECTED_EXPORTS_TABLE = Table("refused_exports", REJECTION_SCHEMA, file_format="json")
EXPORT_MONTH = TimePartitioning("exported_at", "month")


def get_latest_snapshots(exports: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each group's latest snapshot and the number of exports that contain the group."""
    latest_snapshot = F.max(struct(*_SNAPSHOT_COLUMNS)).alias("newest")
    return (
        daily_payload_from_exports(exports, rules)
        .groupBy(*DAILY_GROUP_KEY)
        .agg(latest_snapshot, count_distinct("export_id").alias("versions"))
        .select(*DAILY_GROUP_KEY, "newest.*", "versions")
    )


def _merge_batch(store: Store, exports: DataFrame, rules: DataFrame) -> None:
    new_exports = exports.join(
        store.read(MERGED_EXPORTS_TABLE), "export_id", "left_anti"
    )
    snapshot = struct(*_SNAPSHOT_COLUMNS)
    with materialized(get_latest_snapshots(new_exports, rules)) as incoming:
        months = DAILY_HISTORY_TABLE.period.labels_in(incoming)
        merged = (
            incoming.unionByName(store.read(DAILY_HISTORY_TABLE, months))
            .groupBy(*DAILY_GROUP_KEY)
            .agg(F.max(snapshot).alias("newest"), F.sum("versions").alias("versions"))
        )
        store.replace_periods(
            DAILY_HISTORY_TABLE,
            merged.select(*DAILY_GROUP_KEY, "newest.*", "versions"),
            months,
        )
    store.append(MERGED_EXPORTS_TABLE, new_exports)


def merge_exports(exports: DataFrame, rules: DataFrame, root: str) -> DataFrame:
    """Merge any unprocessed exports, one month per commit, and return the history."""
    store = Store(exports.sparkSession, root)
    for month in sorted(EXPORT_MONTH.labels_in(exports)):
        _merge_batch(store, exports.filter(EXPORT_MONTH.label() == month), rules)
        store.commit()
        store.expire()
    return store.read(DAILY_HISTORY_TABLE).drop("exported_at", "pos")
