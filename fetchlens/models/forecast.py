"""Forecast daily attempts per provider over the coming weeks, for agent capacity planning.

Most providers have too little volume to estimate their own trend or weekly seasonality, so both are
fitted on the total across providers. Each provider contributes its level, and its own seasonality
is shrunk toward the global one according to its volume. Medians and outlier capping keep both the
global and per-provider fits robust to single-day spikes.

The fit uses the full history, with weights that decay exponentially with age.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fetchlens.analytics.providers import provider_daily_counts
from fetchlens.functions.numbers import total
from fetchlens.sources.scratch import materialize

HORIZON_DAYS = 14
LEVEL_HALF_LIFE_DAYS = 14
# Trend and seasonality change more slowly than a provider's level.
SEASONALITY_HALF_LIFE_DAYS = 56
# At this many attempts on a weekday, provider and global seasonality have equal weight.
SEASONALITY_PRIOR_ATTEMPTS = 200
_SLOPE_LAGS = (3, 7, 14, 21, 28, 35, 42, 56)


def fit_global_curve(daily_totals: np.ndarray) -> np.ndarray:
    """Return the expected daily totals for a history of whole weeks and the horizon after it.

    The curve is the median weekly seasonality times a linear trend with the median pairwise slope.
    Days before the log starts and weeks with no attempts are treated as missing data and set to 0.
    """
    days = np.arange(len(daily_totals) + HORIZON_DAYS)
    weeks = daily_totals.reshape(-1, 7)
    has_data = weeks.any(axis=1)
    if not has_data.any():
        return np.zeros(len(days))
    weights = _compute_recency_weights(len(daily_totals), SEASONALITY_HALF_LIFE_DAYS)
    seasonality = _weighted_median(
        weeks[has_data] / weeks[has_data].mean(axis=1, keepdims=True),
        weights[::7][has_data],
    )
    seasonality = np.maximum(seasonality, 0.01)[days % 7]

    is_logged = has_data.repeat(7) & (daily_totals.cumsum() > 0)
    past_days = days[:-HORIZON_DAYS]
    levels, weights = daily_totals / seasonality[past_days], weights * is_logged
    slopes = np.concatenate(
        [(levels[lag:] - levels[:-lag]) / lag for lag in _SLOPE_LAGS]
    )
    slope_weights = np.concatenate(
        [lag * weights[lag:] * is_logged[:-lag] for lag in _SLOPE_LAGS]
    )
    slope = _weighted_median(slopes, slope_weights) if slope_weights.any() else 0.0
    trend = _weighted_median(levels - slope * past_days, weights) + slope * days
    return (
        seasonality
        * np.maximum(trend, 0.01)
        * np.append(is_logged, [True] * HORIZON_DAYS)
    )


def forecast_provider_volume(events: DataFrame, start_date: date) -> DataFrame:
    """Forecast the two weeks beginning at ``start_date``, fitting only on the days before it.

    The result also includes the ``actual`` count and a seasonal naive ``baseline`` that repeats
    the last observed week.
    """
    day, attempts = col("day"), col("attempts")
    day_offset = datediff("attempt_date", lit(start_date)).alias("day")
    daily_counts = materialize(
        provider_daily_counts(events).select("provider_id", day_offset, attempts)
    )
    history = daily_counts.filter(day < 0)

    # Historical days have negative offsets from start_date, so they index the array from its end.
    totals_by_day = dict(history.groupBy(day).agg(F.sum(attempts)).collect())
    observed_days = np.array(list(totals_by_day), int)
    daily_totals = np.zeros(-7 * (min(totals_by_day, default=0) // 7))
    daily_totals[observed_days] = list(totals_by_day.values())
    history_curve, horizon_curve = np.split(
        fit_global_curve(daily_totals), [len(daily_totals)]
    )

    def get_attempts(offset: Column) -> Column:
        return zeroifnull(col("by_day")[offset])

    recent_entry = when(day.between(-7, HORIZON_DAYS - 1), struct(day, attempts))
    forecast = zeroifnull(col("scales")[day % 7]) * lit(horizon_curve.tolist())[day]
    return (
        daily_counts.groupBy("provider_id")
        .agg(map_from_entries(collect_list(recent_entry)).alias("by_day"))
        .join(
            _fit_provider_scales(history, observed_days, history_curve), "provider_id"
        )
        .withColumn("day", explode(sequence(lit(0), lit(HORIZON_DAYS - 1))))
        .select(
            "provider_id",
            date_add(lit(start_date), day).alias("forecast_date"),
            get_attempts(day).alias("actual"),
            get_attempts(day % 7 - 7).alias("baseline"),
            forecast.alias("forecast"),
        )
    )


def _compute_recency_weights(num_days: int, half_life: float) -> np.ndarray:
    """Return exponential decay weights for the last ``num_days``, floored to avoid underflow."""
    return 0.5 ** np.minimum(np.arange(num_days, 0, -1) / half_life, 500)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.quantile(values, 0.5, axis=0, weights=weights, method="inverted_cdf")


def _fit_provider_scales(
    history: DataFrame, observed_days: np.ndarray, curve: np.ndarray
) -> DataFrame:
    """Fit each provider's per-weekday scale factors relative to the global curve."""
    level_weights = _compute_recency_weights(len(curve), LEVEL_HALF_LIFE_DAYS)
    seasonal_weights = _compute_recency_weights(len(curve), SEASONALITY_HALF_LIFE_DAYS)
    daily_arrays = {"shape": curve, "recency": level_weights, "habit": seasonal_weights}
    calendar = pa.table(
        {"day": observed_days}
        | {name: values[observed_days] for name, values in daily_arrays.items()}
    )

    def estimate_scale(weighted_sum: Column, weights: np.ndarray) -> Column:
        return try_divide(weighted_sum, lit(curve @ weights))

    volume = F.sum(col("attempts") * col("habit")).over(
        Window.partitionBy("provider_id")
    )
    typical_attempts = estimate_scale(volume, seasonal_weights) * col("shape")
    level = estimate_scale(F.sum(col("calm") * col("recency")), level_weights)
    weighted_attempts = col("calm") * col("habit")

    def estimate_seasonal_factor(weekday: int) -> Column:
        expected = (
            estimate_scale(F.sum(weighted_attempts), seasonal_weights)
            * (curve * seasonal_weights)[weekday::7].sum()
        )
        observed = total(when(pmod("day", lit(7)) == weekday, weighted_attempts))
        return (observed + SEASONALITY_PRIOR_ATTEMPTS) / (
            expected + SEASONALITY_PRIOR_ATTEMPTS
        )

    return (
        history.join(broadcast(history.sparkSession.createDataFrame(calendar)), "day")
        .withColumn(
            "calm",
            least("attempts", 1.5 * typical_attempts + 3 * sqrt(typical_attempts) + 1),
        )
        .groupBy("provider_id")
        .agg(
            array(
                *(level * estimate_seasonal_factor(weekday) for weekday in range(7))
            ).alias("scales")
        )
    )
