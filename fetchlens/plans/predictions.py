"""Queries that fit and apply a model. See :mod:`fetchlens.models` for details."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fetchlens.models import anomalies, effects
from fetchlens.models.attempt_success import predict_attempt_success
from fetchlens.models.clusters import cluster_profiles, build_provider_profiles
from fetchlens.models.completion_odds import compute_completion_probabilities
from fetchlens.models.dropout import predict_dropout
from fetchlens.models.forecast import forecast_provider_volume
from fetchlens.models.session_expiry import predict_session_expiry
from fetchlens.plans import report
from fetchlens.plans.period import FORECAST_START, LAST_DAY, LOG_END, MODEL_SPLIT
from fetchlens.sources.readers import read_events


def completion_odds_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a thread eventually completes, per provider and status."""
    return compute_completion_probabilities(read_events(spark, data_dir))


def account_provider_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate account and provider effects on success, each controlling for the other."""
    return effects.fit_account_provider_effects(read_events(spark, data_dir))


def attempt_success_model(
    spark: SparkSession, data_dir: str, split: datetime = MODEL_SPLIT
) -> DataFrame:
    """Predict whether each attempt succeeds, using only features available before the attempt."""
    return predict_attempt_success(read_events(spark, data_dir), split)


def session_expiry_model(
    spark: SparkSession,
    data_dir: str,
    split: datetime = MODEL_SPLIT,
    as_of: datetime = LOG_END,
) -> DataFrame:
    """Predict at each login whether the user is prompted again within a week."""
    return predict_session_expiry(
        report.valid_sessions(spark, data_dir, as_of), split, as_of
    )


def connection_dropout_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = MODEL_SPLIT
) -> DataFrame:
    """Predict which users stop fetching from a provider for the next four weeks."""
    return predict_dropout(read_events(spark, data_dir), cutoff)


def provider_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers by their distribution of attempt outcomes."""
    return cluster_profiles(build_provider_profiles(read_events(spark, data_dir)))


def provider_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each provider's daily attempts for two weeks and compare with actuals."""
    return forecast_provider_volume(read_events(spark, data_dir), start)


def account_anomaly_scores(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute daily anomaly scores for each account against its own recent baseline."""
    return anomalies.score_account_anomalies(read_events(spark, data_dir), last_day)
