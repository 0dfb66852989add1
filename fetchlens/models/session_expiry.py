"""Predict, at login, the probability that the user is prompted to log in again within a week."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, log, struct, zeroifnull

from fetchlens.functions.times import HOUR, timestamp_literal
from fetchlens.models.classifier import BinaryClassifier
from fetchlens.operators.sequences import with_preceding_max
from fetchlens.operators.slicing import slice_by_time
from fetchlens.report.sessions import SESSION_KEY
from fetchlens.report.threads import CONNECTION_KEY
from fetchlens.sources.scratch import materialize

EARLY_EXPIRY_WINDOW = timedelta(days=7)
_NUMERIC_FEATURES = ("is_first_login", "log_previous_length")


def build_session_examples(sessions: DataFrame) -> DataFrame:
    """Build one labeled example per session, with features from the previous session.

    The previous session has ended by login time, so using its duration causes no leakage.
    """
    session_struct = struct("login_time", "session_hours")
    # Sessions last at least three minutes, so a connection's time slices cannot be oversized.
    sliced_sessions = slice_by_time(
        sessions.withColumn("created_at", col("login_time"))
    )
    expired_early = col("next_login_time") - col("login_time") <= EARLY_EXPIRY_WINDOW
    log_previous_length = log(
        col("previous.session_hours") / (EARLY_EXPIRY_WINDOW / HOUR)
    )
    return with_preceding_max(
        sliced_sessions, CONNECTION_KEY, "previous", session_struct
    ).select(
        *SESSION_KEY,
        expired_early.eqNullSafe(True).alias("expired_early"),
        isnull("previous").alias("is_first_login"),
        zeroifnull(log_previous_length).alias("log_previous_length"),
    )


def predict_session_expiry(
    sessions: DataFrame, split_time: datetime, as_of: datetime
) -> DataFrame:
    """Predict ``expiry_chance`` for sessions starting at or after ``split_time``.

    Labels take a week to mature, so the model trains on logins up to a week before ``split_time``.
    Predictions are returned with their true labels for logins up to a week before ``as_of``.
    """
    examples = materialize(build_session_examples(sessions))
    login_time = col("login_time")
    train_df = examples.filter(
        login_time < timestamp_literal(split_time - EARLY_EXPIRY_WINDOW)
    )
    model = BinaryClassifier(
        train_df, "expired_early", _NUMERIC_FEATURES, ["provider_id"]
    )
    test_df = examples.filter(
        (login_time >= timestamp_literal(split_time))
        & (login_time < timestamp_literal(as_of - EARLY_EXPIRY_WINDOW))
    )
    return model.score(test_df, "expiry_chance").drop(*_NUMERIC_FEATURES)
