"""Stored per-group counts, updated incrementally with signed deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fetchlens.functions.numbers import sum_columns
from fetchlens.session import get_target_parallelism, compute_task_count
from fetchlens.sources.store import Store, Table


def apply_count_deltas(
    store: Store, table: Table, deltas: DataFrame, count_columns: Sequence[str]
) -> list[str]:
    """Add signed deltas to a table's ``count_columns`` per group and return the rewritten periods.

    A group is deleted when its first count column drops to 0. Stored groups are shuffled only once,
    in sorted runs that compress well.
    """
    periods = table.period.labels_in(deltas)
    group_columns = [name for name in table.schema.names if name not in count_columns]
    stored_df = store.read(table, periods)
    deltas = deltas.select(*table.schema.names)
    num_partitions = max(
        get_target_parallelism(store.spark), compute_task_count(stored_df.union(deltas))
    )
    totals_df = (
        stored_df.unionByName(
            deltas.groupBy(*group_columns).agg(*sum_columns(*count_columns))
        )
        .withColumn("_period", table.period.label())
        .repartitionByRange(num_partitions, "_period", *group_columns)
        .groupBy("_period", *group_columns)
        .agg(*sum_columns(*count_columns))
    )
    store.replace_periods(
        table,
        totals_df.filter(col(count_columns[0]) > 0),
        periods,
        ranged_by=group_columns,
    )
    return periods
