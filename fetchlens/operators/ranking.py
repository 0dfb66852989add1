"""Distributed global ranking and top-N filtering."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fetchlens.sources.scratch import materialize

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def filter_top_tiers(df: DataFrame, tier_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``tier_cols`` descending, including ties.

    A tier is a group of rows with equal values. Finding the cutoff tier needs only a count per
    tier, and keeps all lower rows out of a downstream sort.
    """
    tier_key = struct(*tier_cols)
    tier_counts = (
        df.groupBy(tier_key.alias("tier")).count().orderBy(desc("tier")).limit(limit)
    )
    preceding_count = F.sum("count").over(Window.orderBy(desc("tier"))) - col("count")
    cutoff = (
        tier_counts.withColumn("ahead", preceding_count)
        .filter(col("ahead") < limit)
        .agg(F.min("tier"))
    )
    return df.filter(tier_key >= cutoff.scalar())


def with_global_rank(
    df: DataFrame, order: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Add ``place``, the 1-based rank by ``order``, and keep the first ``limit`` rows if given.

    ``order`` must have no ties. An unpartitioned ``row_number`` runs in a single task, as does the
    final stage of a sort with a large limit. Instead, each partition of a range sort numbers its
    own rows and offsets them by the row count of the preceding partitions.
    """
    numbered = df.orderBy(*order).withColumns(
        {
            "_part": spark_partition_id(),
            "place": monotonically_increasing_id().bitwiseAND(_INDEX_MASK) + 1,
        }
    )
    within_limit = lit(True) if limit is None else col("place") <= limit
    # Range bounds are sampled, so partition sizes and rows must come from the same run of the sort.
    numbered = materialize(numbered.filter(within_limit))
    partition_sizes = dict(numbered.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<long>")[col("_part")]
    ranked = numbered.withColumn("place", col("place") + offset)
    return ranked.filter(within_limit).select("place", *df.columns)
