"""Alert when a provider's failed and blocked events outnumber its successes in a 6-hour window."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from fetchlens.functions.numbers import sum_columns
from fetchlens.functions.outcomes import BLOCKED, FAILED, SUCCESS, has_outcome
from fetchlens.functions.times import (
    SECOND,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
)
from fetchlens.report.threads import all_not_null
from fetchlens.sources.files import FileSystem
from fetchlens.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from fetchlens.streaming.inbox import read_file_stream
from fetchlens.streaming.timely import MAX_LAG, is_within_max_lag

WINDOW, SLIDE = "6 hours", "1 hour"
MIN_EVENTS = 5
END_OF_LOG = datetime(9000, 1, 1)

ALERT = build_schema(
    provider_id=STRING,
    window_start=TIMESTAMP_NTZ,
    event_count=LONG,
    bad_events=LONG,
    accounts_hit=LONG,
)
_HEARTBEAT = build_schema(created_at=TIMESTAMP_NTZ)


def raise_failure_alerts(events: DataFrame, root: str) -> DataStreamWriter:
    """Emit each alert once, when the watermark passes the end of its window.

    The three chained aggregations roll up by event, account and provider. Each does a partial
    aggregation before its shuffle, which ``dropDuplicates`` and a per-window account set would not.
    """
    spark = events.sparkSession
    FileSystem(spark, root).make_folder(f"{root}/heartbeats")
    heartbeats = read_file_stream(spark, f"{root}/heartbeats", _HEARTBEAT)
    is_monitored = (
        is_within_max_lag()
        & all_not_null("provider_id")
        & has_outcome(SUCCESS, FAILED, BLOCKED)
    )
    is_failure = has_outcome(FAILED, BLOCKED)
    distinct_events = (
        events.filter(is_monitored)
        .unionByName(heartbeats, allowMissingColumns=True)
        .select(
            timestamp_micros(epoch_micros("created_at")).alias("time"),
            "event_id",
            "provider_id",
            is_failure.alias("bad"),
            when(is_failure, col("account_id")).alias("account_hit"),
        )
        # Add a second: Spark drops events exactly at the watermark, but MAX_LAG is inclusive.
        .withWatermark("time", f"{(MAX_LAG + SECOND) // SECOND} seconds")
        .groupBy(window("time", SLIDE), "provider_id", "account_hit", "bad", "event_id")
        .count()
    )
    account_counts = distinct_events.groupBy(
        window("window", WINDOW, SLIDE), "provider_id", "account_hit"
    ).agg(count("*").alias("event_count"), count_if("bad").alias("bad_events"))
    alerts = (
        account_counts.groupBy("window", "provider_id")
        .agg(
            *sum_columns("event_count", "bad_events"),
            count("account_hit").alias("accounts_hit"),
        )
        .filter(col("event_count") >= MIN_EVENTS)
        .filter(col("bad_events") * 2 > col("event_count"))
        .withColumn("window_start", from_epoch_micros(unix_micros("window.start")))
        .select(*ALERT.names)
    )
    return (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .options(path=f"{root}/alerts", checkpointLocation=f"{root}/checkpoint")
    )


def send_heartbeat(spark: SparkSession, root: str, loaded_until: datetime) -> None:
    """Signal that all events loaded before ``loaded_until`` have arrived.

    The watermark only advances on new events, so an idle stream needs a heartbeat to close its
    last windows. Passing :data:`END_OF_LOG` closes all windows permanently.
    """
    heartbeat = spark.range(1, numPartitions=1).select(
        timestamp_literal(loaded_until).alias("created_at")
    )
    heartbeat.write.mode("append").parquet(f"{root}/heartbeats")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ALERT).parquet(f"{root}/alerts")
