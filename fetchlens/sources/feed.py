"""Parse, validate and deduplicate the event feed's raw JSON lines, assigning each a verdict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from fetchlens.functions.json_text import parse_object, parse_utc_time
from fetchlens.operators.joins import null_safe_join
from fetchlens.sources.schemas import EVENT_LOG, STRING, build_schema

# Maps the JSON keys of a feed line to event log columns.
LINE_KEYS = {
    "thread_id": "thread_id",
    "user_id": "user_id",
    "account_id": "account_id",
    "provider_id": "provider_id",
    "provider_name": "provider_name",
    "task_completion_status": "status",
    "initiator": "initiator",
    "createdAt": "created_at",
}
LINE_SCHEMA = build_schema(**dict.fromkeys(LINE_KEYS, STRING))

MALFORMED, NO_ID, BAD_TIME = INVALID = ("malformed", "no_id", "bad_time")
DUPLICATE, ACCEPTED = "duplicate", "accepted"


def is_invalid() -> Column:
    return col("verdict").isin(*INVALID)


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse feed lines into event columns and add a ``verdict``, which is null for valid lines.

    Only invalid lines keep their ``raw_json``, so large values of unknown keys are never shuffled.
    """
    line = col("line")
    event_columns = {column: line[key] for key, column in LINE_KEYS.items()}
    raw_created_at = event_columns["created_at"]
    event_columns["created_at"] = parse_utc_time(raw_created_at)
    verdict = (
        when(line.isNull(), MALFORMED)
        .when(col("event_id").isNull(), NO_ID)
        .when(
            raw_created_at.isNotNull() & event_columns["created_at"].isNull(), BAD_TIME
        )
    )
    # The explode blocks predicate pushdown, which would make later filters parse the line again.
    parsed_line = explode(array(parse_object(col("raw_json"), LINE_SCHEMA)))
    return (
        feed.withColumn("line", parsed_line)
        .withColumns({"verdict": verdict, **event_columns})
        .withColumn("raw_json", when(is_invalid(), col("raw_json")))
        .drop("line")
    )


def select_new_events(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first valid line of each event not yet in the log, as log rows with ``line_id``.

    ``lines`` is the output of :func:`parse_lines` and is read several times, so materialize it first.
    Only the log's ``event_id`` column is scanned, and only within the feed's id range. For a small
    feed, this lookup needs no shuffle.
    """
    valid_lines = lines.filter(col("verdict").isNull())
    line_struct = struct(
        col("received_at").alias("loaded_at"), "line_id", *LINE_KEYS.values()
    )
    first_lines = valid_lines.groupBy("event_id").agg(F.min(line_struct).alias("line"))
    feed_ids = valid_lines.select("event_id").distinct()
    in_range = col("event_id").between(
        *valid_lines.agg(F.min("event_id"), F.max("event_id")).first()
    )
    log_ids_in_range = log.select("event_id").filter(in_range)
    existing_ids = null_safe_join(
        log_ids_in_range, feed_ids, ["event_id"], "left_semi"
    ).distinct()
    new_events = first_lines.join(existing_ids, "event_id", "left_anti").select(
        "event_id", "line.*"
    )
    return new_events.select(*EVENT_LOG.names, "line_id")


def assign_line_verdicts(lines: DataFrame, accepted_events: DataFrame) -> DataFrame:
    """Return every parsed line with its final verdict, given the output of :func:`select_new_events`.

    Event columns are populated for accepted lines only.
    """
    rejected_lines = lines.join(
        accepted_events.select("line_id"), "line_id", "left_anti"
    ).select(
        "line_id", "event_id", coalesce("verdict", lit(DUPLICATE)).alias("verdict")
    )
    verdict = lit(ACCEPTED).alias("verdict")
    accepted_lines = accepted_events.select(
        "line_id", "event_id", verdict, *LINE_KEYS.values()
    )
    return accepted_lines.unionByName(rejected_lines, allowMissingColumns=True)
