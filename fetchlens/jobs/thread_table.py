"""Incrementally maintain each thread's winner (top-ranked event) without rescanning the log.

A winner is a max aggregate, so merging batches is idempotent and order-independent, and an
interrupted run can be resumed by rerunning it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from fetchlens.operators.joins import compare_versions
from fetchlens.report.threads import (
    WINNER_COLUMNS,
    final_threads,
    all_not_null,
    ranking_struct,
)
from fetchlens.session import compute_task_count, using_bounded_tasks
from fetchlens.sources.files import PARQUET_CODEC
from fetchlens.sources.keyed_table import ChangeSet, PartialSnapshot, KeyedTable
from fetchlens.sources.schemas import EVENT, select_fields
from fetchlens.sources.scratch import scratch_folder
from fetchlens.sources.store import TimePartitioning, Store


def make_winner_table(name: str, columns: Sequence[str] = WINNER_COLUMNS) -> KeyedTable:
    """Define a winner table with the given ``columns`` plus the key and ranking columns."""
    schema = select_fields(
        EVENT, "thread_id", "status", "created_at", "event_id", *columns
    )
    return KeyedTable(name, schema, key=("thread_id",))


THREADS_TABLE = make_winner_table("threads")
LOAD_DAY = TimePartitioning("loaded_at", "day")
# A single task sorts and writes each bucket, so limit a bucket to a few tasks' worth of winners.
TASKS_PER_BUCKET = 4


def merge_winners(
    store: Store,
    table: KeyedTable,
    events: DataFrame,
    select_winners: Callable[..., DataFrame],
    excerpt: PartialSnapshot | None = None,
) -> ChangeSet:
    """Upsert the batch's winners where they are new or outrank the stored ones, without committing.

    If given, ``excerpt`` must be a partial snapshot of the table covering all threads in the batch.
    """
    batch_winners = select_winners(events, *table.values)
    if not table.exists(store):
        _initialize_buckets(store, events)
        table.replace(store, batch_winners)
        row = struct(*table.values)
        inserted = table.read(store).withColumns(
            {"old": when(lit(False), row), "new": row}
        )
        return ChangeSet(inserted, table.key)
    ranked_event = ranking_struct(table.values)

    def read_stored_winners(thread_ids: DataFrame | None = None) -> DataFrame:
        """Return each thread's max version, which is current because a winner's rank only rises."""
        versions = table.versions(store, thread_ids, excerpt)
        return versions.groupBy("thread_id").agg(F.max(ranked_event).alias("old"))

    # Only a plain equi-join reuses the batch's partitioning, so look up the null key separately.
    null_key_winner = (
        read_stored_winners().filter(~all_not_null("thread_id")).select("old").scalar()
    )
    merged = (
        batch_winners.select("thread_id", ranked_event.alias("new"))
        .join(
            read_stored_winners(thread_ids=events.select("thread_id")),
            "thread_id",
            "left",
        )
        .withColumn(
            "old",
            when(all_not_null("thread_id"), col("old")).otherwise(null_key_winner),
        )
        .withColumn("new", greatest("old", "new"))
    )
    is_changed = ~col("new.event_id").eqNullSafe(col("old.event_id"))
    return table.update(store, merged.filter(is_changed))


def _initialize_buckets(
    store: Store, events: DataFrame, size: int | None = None
) -> None:
    if not store.has_buckets():
        store.buckets(at_least=compute_task_count(events, size) // TASKS_PER_BUCKET)


def start_threads(events: DataFrame, root: str) -> DataFrame:
    """Return the winners for a full log, and store them unless ``root`` already has the table."""
    store = Store(events.sparkSession, root)
    if THREADS_TABLE.exists(store):
        return final_threads(events)
    size = events.count()
    with using_bounded_tasks(events, size):
        _initialize_buckets(store, events, size)
        update_threads(store, events)
    store.commit()
    return THREADS_TABLE.read(store)


def update_threads(
    store: Store, events: DataFrame, excerpt: PartialSnapshot | None = None
) -> ChangeSet:
    """Merge one batch of events, without committing."""
    return merge_winners(store, THREADS_TABLE, events, final_threads, excerpt)


def upsert_threads(events: DataFrame, root: str) -> DataFrame:
    """Merge new events, one load day per commit, and return the table.

    Events that span several days are first partitioned by day, and the stored winners of their
    threads are copied to a partial snapshot. This way, a day's merge scans neither the other days'
    events nor the full table.
    """
    spark = events.sparkSession
    store = Store(spark, root)
    days = sorted(LOAD_DAY.labels_in(events))
    dated_events = events.withColumn("load_day", LOAD_DAY.label())
    excerpt = None
    with scratch_folder(spark, "upsert") as folder:
        if len(days) > 1:
            dated_events.write.parquet(
                f"{folder}/days", partitionBy="load_day", compression=PARQUET_CODEC
            )
            dated_events = spark.read.schema(dated_events.schema).parquet(
                f"{folder}/days"
            )
            # Each bucket holds its lookup ids in memory, so only snapshot when they will fit.
            if (
                THREADS_TABLE.exists(store)
                and compute_task_count(dated_events) <= store.buckets()
            ):
                excerpt = THREADS_TABLE.excerpt(
                    store, dated_events.select("thread_id"), f"{folder}/contested"
                )
        for day in days:
            update_threads(store, dated_events.filter(col("load_day") == day), excerpt)
            store.commit()
    return THREADS_TABLE.read(store)


def mark_changes(before: DataFrame, after: DataFrame, root: str) -> DataFrame:
    """Label the result of :func:`upsert_threads` with ``change_kind`` since :func:`start_threads`.

    If the table still uses its original base files, only the threads that have changed since then
    are compared.
    """

    def diff_threads(old: DataFrame, new: DataFrame) -> DataFrame:
        return compare_versions(old, new, ["thread_id"]).select(
            "thread_id", "new.*", "change_kind"
        )

    if set(before.inputFiles()).isdisjoint(after.inputFiles()):
        return diff_threads(before, after)
    unchanged, outgoing, incoming = THREADS_TABLE.since_settled(
        Store(after.sparkSession, root)
    )
    return diff_threads(outgoing, incoming).unionByName(
        unchanged.withColumn("change_kind", lit("kept"))
    )
