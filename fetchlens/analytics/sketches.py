"""Approximate quantiles, distinct counts and heavy hitters using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    to_json,
    trunc,
)

from fetchlens.functions.outcomes import ERROR_OUTCOMES, has_outcome
from fetchlens.functions.times import truncate_to_date
from fetchlens.report.sessions import SESSION_GROUP_KEY
from fetchlens.report.threads import all_not_null
from fetchlens.sources.schemas import BINARY, DATE, STRING, build_schema

# The relative rank error of a quantile is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2^14 registers: 16 kB per sketch, and a standard error of 0.8 percent.
REACH_SKETCH_LG_K = 14
_REACH_COLUMNS = {"threads": "thread_id", "users": "user_id", "accounts": "account_id"}
REACH_SKETCH_SCHEMA = build_schema(
    provider_id=STRING, event_date=DATE, **dict.fromkeys(_REACH_COLUMNS, BINARY)
)

# A pair is a heavy hitter if it accounts for at least 1 / HEAVY_HITTER_ONE_IN of the rows.
HEAVY_HITTER_ONE_IN = 200
# With this many counters, estimates overcount by at most 1/4,000 of all rows and never undercount.
HEAVY_HITTER_COUNTERS = 10_000
_MERGE_GROUPS = 256


def session_median_approx(sessions: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate median duration per session group."""
    return sessions.groupBy(*SESSION_GROUP_KEY).agg(
        count("*").alias("sessions"),
        F.min("session_hours").alias("min_hours"),
        F.max("session_hours").alias("max_hours"),
        percentile_approx("session_hours", 0.5, QUANTILE_ACCURACY).alias("p50_hours"),
    )


def session_quantiles_approx(sessions: DataFrame, steps: int = 100) -> DataFrame:
    """Compute approximate session duration quantiles per provider and overall (null provider)."""
    probabilities = [step / steps for step in range(1, steps)]
    quantiles = concat(
        array(F.min("session_hours")),
        percentile_approx("session_hours", probabilities, QUANTILE_ACCURACY),
        array(F.max("session_hours")),
    )
    return (
        sessions.rollup("provider_id")
        .agg(count("*").alias("sessions"), quantiles.alias("curve"))
        .select("*", posexplode("curve").alias("quantile_no", "session_hours"))
        .select("provider_id", "quantile_no", "sessions", "session_hours")
    )


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of threads, users and accounts per provider and day."""
    sketches = [
        # The sketch ignores empty strings, which are valid here. A prefix makes them count, while nulls stay null.
        hll_sketch_agg(concat(lit("="), column), REACH_SKETCH_LG_K).alias(name)
        for name, column in _REACH_COLUMNS.items()
    ]
    return (
        events.filter(all_not_null("provider_id", "created_at"))
        .groupBy("provider_id", truncate_to_date("created_at").alias("event_date"))
        .agg(*sketches)
    )


def reach_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per provider and month from daily sketches; null keys mark totals."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _REACH_COLUMNS
    ]
    sketches_with_month = sketches.withColumn(
        "month_start", trunc("event_date", "month")
    )
    return sketches_with_month.cube("provider_id", "month_start").agg(*estimates)


def failure_heavy_hitters(events: DataFrame) -> DataFrame:
    """Find the (account, provider) pairs with at least 1 in 200 of all error rows.

    Runs in a single pass: each task builds a frequent-items sketch, and the sketches are merged in
    two stages.
    """
    key_columns = ("account_id", "provider_id")
    num_counters = lit(HEAVY_HITTER_COUNTERS)
    sketch = call_function(
        "approx_top_k_accumulate", to_json(array(*key_columns)), num_counters
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(2 * HEAVY_HITTER_ONE_IN)
    )
    ids = from_json("item", "array<string>")
    return (
        events.filter(all_not_null(*key_columns) & has_outcome(*ERROR_OUTCOMES))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Without a grouping key, a task with no rows would emit an empty sketch, which Spark fails on.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select("total_rows", inline(top_items))
        .filter(col("count") * HEAVY_HITTER_ONE_IN >= col("total_rows"))
        .select(
            *(ids[index].alias(name) for index, name in enumerate(key_columns)),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
