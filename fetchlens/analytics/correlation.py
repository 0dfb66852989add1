"""Correlation of daily error rates between providers, which can indicate a shared root cause."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from fetchlens.analytics.providers import provider_daily_counts
from fetchlens.functions.outcomes import ERROR_OUTCOMES
from fetchlens.sources.schemas import DOUBLE, LONG, STRING, build_schema
from fetchlens.sources.scratch import materialize

MIN_ATTEMPTS_PER_DAY = 2
MIN_SHARED_DAYS = 7
VARIANCE_EPSILON = 1e-9
PROVIDERS_PER_BLOCK = 128

_MAX_VALUES_PER_BATCH = 1 << 21
_PAIR_SCHEMA = build_schema(
    one=STRING, other=STRING, shared_days=LONG, correlation=DOUBLE
)


def provider_failure_correlation(
    events: DataFrame, providers_per_block: int = PROVIDERS_PER_BLOCK
) -> DataFrame:
    """Compute pairwise Pearson correlations of providers' daily error rates over shared days.

    A self-join on date would shuffle every pair once per day. Instead, each provider's time series
    is collected into one row, the rows are hashed into blocks, and each pair of blocks yields one
    tile of the correlation matrix. Only pairs that appear in the result are materialized as rows.
    """
    error_rate = sum(col(outcome.count_column) for outcome in ERROR_OUTCOMES) / col(
        "attempts"
    )
    data_point = struct(
        unix_date("attempt_date").alias("day"), error_rate.alias("share")
    )
    provider_series = materialize(
        provider_daily_counts(events)
        .where(col("attempts") >= MIN_ATTEMPTS_PER_DAY)
        .groupBy("provider_id")
        .agg(collect_list(data_point).alias("points"))
        .where(size("points") >= MIN_SHARED_DAYS)
        .select("provider_id", "points.day", "points.share")
    )
    num_blocks = max(1, math.ceil(provider_series.count() / providers_per_block))

    # Nested so that it is pickled by value and executors do not need to import this package.
    def correlate_blocks(block_ids: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        all_days = np.unique(np.concatenate(pdf["day"].to_list()))
        rates = np.full((len(pdf), len(all_days)), np.nan)
        for index, (days, values) in enumerate(
            zip(pdf["day"], pdf["share"], strict=True)
        ):
            rates[index, np.searchsorted(all_days, days)] = values
        left_indices, right_indices = (
            np.flatnonzero(pdf["block"] == block) for block in block_ids
        )
        pairs = np.stack(np.meshgrid(left_indices, right_indices)).reshape(2, -1)
        pairs = pairs[:, pairs[0] < pairs[1]] if block_ids[0] == block_ids[1] else pairs

        results = []
        num_batches = pairs.size * len(all_days) // _MAX_VALUES_PER_BATCH + 1
        for batch in np.array_split(pairs, num_batches, axis=1):
            is_shared = ~np.isnan(rates[batch]).any(axis=0)
            values = np.where(is_shared, rates[batch], np.nan)
            shared_days = is_shared.sum(axis=1)
            has_variance = np.fmax.reduce(values, axis=2) > np.fmin.reduce(
                values, axis=2
            )
            is_valid = has_variance.all(axis=0) & (shared_days >= MIN_SHARED_DAYS)
            dx, dy = np.nan_to_num(
                values[:, is_valid] - np.nanmean(values[:, is_valid], 2, keepdims=True)
            )
            corr = (dx * dy).sum(axis=1) / np.sqrt(
                (dx**2).sum(axis=1) * (dy**2).sum(axis=1)
            )
            columns = [
                *pdf["provider_id"].to_numpy()[batch[:, is_valid]],
                shared_days[is_valid],
                corr,
            ]
            results.append(
                pd.DataFrame(dict(zip(_PAIR_SCHEMA.names, columns, strict=True)))
            )
        return pd.concat(results)

    corr = col("correlation")
    return (
        provider_series.withColumn("block", pmod(F.hash("provider_id"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInPandas(correlate_blocks, _PAIR_SCHEMA)
        .select(
            least("one", "other").alias("provider_a"),
            greatest("one", "other").alias("provider_b"),
            "shared_days",
            when(F.abs(corr) <= VARIANCE_EPSILON, 0.0)
            .otherwise(corr)
            .alias("correlation"),
        )
    )
