"""Entity resolution for renamed providers and for accounts that share users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    lower,
    nullif,
    row_number,
    struct,
    trim,
)

from fetchlens.functions.numbers import total
from fetchlens.functions.outcomes import SUCCESS, outcome_counts
from fetchlens.functions.times import truncate_to_date
from fetchlens.operators.components import find_connected_components
from fetchlens.operators.joins import null_safe_join
from fetchlens.report.segments import INTERNAL, with_segment
from fetchlens.report.threads import attempts, all_not_null
from fetchlens.sources.schemas import DATE, INT, STRING, build_schema
from fetchlens.sources.scratch import materialize

NAME_HISTORY_SCHEMA = build_schema(
    provider_id=STRING,
    valid_from=DATE,
    valid_to=DATE,
    provider_name=STRING,
    version_no=INT,
)


def provider_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of provider names, using each day's most frequent name."""
    named_events = events.filter(
        all_not_null("provider_id", "created_at") & (col("provider_name") != "")
    )
    most_frequent_name = F.min(struct(-col("events"), "provider_name"))["provider_name"]
    provider_window = Window.partitionBy("provider_id").orderBy("valid_from")
    name_changed = (
        ~lag("provider_name").over(provider_window).eqNullSafe(col("provider_name"))
    )
    return (
        named_events.groupBy(
            "provider_id",
            truncate_to_date("created_at").alias("valid_from"),
            "provider_name",
        )
        .agg(count_distinct("event_id").alias("events"))
        .groupBy("provider_id", "valid_from")
        .agg(most_frequent_name.alias("provider_name"))
        .withColumn("renamed", name_changed)
        .filter("renamed")
        .withColumn("valid_to", lead("valid_from").over(provider_window))
        .withColumn("version_no", row_number().over(provider_window))
        .select(*NAME_HISTORY_SCHEMA.names)
    )


def provider_identity_groups(events: DataFrame) -> DataFrame:
    """Group provider ids that have ever shared a name, ignoring case and surrounding spaces."""
    normalized_name = nullif(lower(trim("provider_name")), lit(""))
    raw_names = events.filter(all_not_null("provider_id")).select(
        "provider_id", "provider_name"
    )
    name_edges = materialize(
        raw_names.distinct().select("provider_id", normalized_name.alias("name"))
    )
    groups = find_connected_components(name_edges, "provider_id", "name")
    provider_counts = (
        attempts(events, "provider_id", "status")
        .groupBy("provider_id")
        .agg(*outcome_counts(SUCCESS))
    )
    group_totals = (
        groups.join(provider_counts, "provider_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            total("attempts").alias("group_attempts"),
            total("successes").alias("group_successes"),
        )
    )
    return null_safe_join(groups, group_totals, ["group_id"])


def linked_account_groups(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Group accounts connected by shared users, and flag groups with an internal account."""
    account_users = materialize(
        events.filter(all_not_null("account_id"))
        .select("account_id", "user_id")
        .distinct()
    )
    groups = materialize(
        find_connected_components(account_users, "account_id", "user_id")
    )
    account_stats = (
        with_segment(groups, rules)
        .groupBy("group_id")
        .agg(
            count("*").alias("group_accounts"),
            bool_or(col("seg") == INTERNAL).alias("touches_internal"),
        )
    )
    user_counts = (
        account_users.join(groups, "account_id")
        .groupBy("group_id")
        .agg(count_distinct("user_id").alias("group_users"))
    )
    return null_safe_join(
        groups, account_stats.join(user_counts, "group_id"), ["group_id"]
    ).select(
        "account_id", "group_id", "group_accounts", "group_users", "touches_internal"
    )
