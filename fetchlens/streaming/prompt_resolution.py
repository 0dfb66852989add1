"""Match each login prompt with the connection's next success, or report it as unresolved.

A stream-stream join would pair every prompt of a connection with every success in the next 24
hours, all in one task. Instead, the last two days of prompts and successes are buffered in a stored
table, and each micro-batch uses a forward as-of join to finalize the prompts whose result can no
longer change.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.streaming import DataStreamWriter

from fetchlens.functions.outcomes import LOGIN, SUCCESS, has_outcome
from fetchlens.functions.times import epoch_micros, from_epoch_micros
from fetchlens.operators.sequences import with_running_min
from fetchlens.operators.slicing import SkewSlicer
from fetchlens.report.threads import CONNECTION_KEY, all_not_null
from fetchlens.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, build_schema
from fetchlens.sources.store import Store, Table
from fetchlens.streaming.sink import build_store_writer
from fetchlens.streaming.timely import MAX_LAG, is_within_max_lag

RESOLUTION_TIMEOUT = timedelta(hours=24)

_EVENT = build_schema(event_id=LONG, user_id=STRING, provider_id=STRING)
PENDING_EVENTS = Table(
    "waiting_events", build_schema(_EVENT, created_at=TIMESTAMP_NTZ, is_prompt=BOOLEAN)
)
RESOLUTIONS = Table(
    "prompt_resolutions",
    build_schema(_EVENT, prompted_at=TIMESTAMP_NTZ, resolved_at=TIMESTAMP_NTZ),
)


def resolve_prompts(events: DataFrame, root: str) -> DataStreamWriter:
    """Write each prompt's result exactly once. Events must arrive in ``loaded_at`` order."""
    return build_store_writer(events, root, _resolve_batch)


def resolve_remaining_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Finalize the prompts still pending at the end of the log, and return all results."""
    store = Store(spark, root)
    _finalize_prompts(store, store.read(PENDING_EVENTS), is_final=lit(True))
    store.commit()
    return store.read(RESOLUTIONS)


def _resolve_batch(store: Store, events: DataFrame) -> None:
    (max_loaded_at,) = events.agg(epoch_micros(F.max("loaded_at"))).first()
    if max_loaded_at is None:
        return
    new_events = (
        events.filter(
            is_within_max_lag()
            & all_not_null(*CONNECTION_KEY)
            & has_outcome(LOGIN, SUCCESS)
        )
        .withColumn("is_prompt", has_outcome(LOGIN))
        .select(*PENDING_EVENTS.schema.names)
    )
    cutoff = from_epoch_micros(lit(max_loaded_at)) - lit(MAX_LAG + RESOLUTION_TIMEOUT)
    _finalize_prompts(
        store, new_events.union(store.read(PENDING_EVENTS)), col("created_at") < cutoff
    )


def _finalize_prompts(store: Store, pending_df: DataFrame, is_final: Column) -> None:
    event_time = col("created_at")
    success_time = when(~col("is_prompt"), event_time)
    # Prompts sort first on ties, so a success with the same timestamp does not resolve them.
    latest_first = [desc("created_at"), desc("is_prompt"), desc("event_id")]
    sliced_df = SkewSlicer(pending_df).cut(
        pending_df.distinct(), CONNECTION_KEY, latest_first
    )
    matched_df = with_running_min(
        sliced_df, CONNECTION_KEY, "success_at", success_time, latest_first
    )
    within_timeout = col("success_at") <= event_time + lit(RESOLUTION_TIMEOUT)
    resolutions_df = matched_df.filter(col("is_prompt") & is_final).withColumns(
        {
            "prompted_at": event_time,
            "resolved_at": when(within_timeout, col("success_at")),
        }
    )
    store.append(RESOLUTIONS, resolutions_df)
    store.replace(PENDING_EVENTS, pending_df.filter(~is_final).distinct())
