"""Test exact models against brute force, and predictive models for holdout accuracy and leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
    xxhash64,
)

from fetchlens.analytics.correlation import provider_failure_correlation
from fetchlens.functions.times import timestamp_literal
from fetchlens.models import anomalies, classifier, clusters, effects, forecast
from fetchlens.models.attempt_success import predict_attempt_success
from fetchlens.models.classifier import BinaryClassifier
from fetchlens.models.completion_odds import compute_completion_probabilities
from fetchlens.models.dropout import predict_dropout
from fetchlens.models.session_expiry import predict_session_expiry
from fetchlens.operators.slicing import HOT_KEY_ROWS_SETTING
from fetchlens.plans import predictions, report
from fetchlens.plans.period import FORECAST_START, LOG_END, MODEL_SPLIT
from fetchlens.plans.sql import load_sql
from fetchlens.sources.readers import read_events
from fetchlens.sources.schemas import DOUBLE, BOOLEAN, STRING, build_schema
from fetchlens.sources.scratch import materialize
from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import DONE, FAILED, LOGIN, make_event, make_df


def brute_force_absorption_probabilities(
    rows: list[dict],
) -> dict[tuple, tuple[int, float]]:
    threads = defaultdict(set)
    transitions = defaultdict(Counter)
    for row in rows:
        thread_key = (row["provider_id"], row["thread_id"])
        step = (row["created_at"], row["event_id"], row["status"])
        if None not in thread_key + step:
            threads[thread_key].add(step)
    for (provider, _), steps in threads.items():
        for status, next_status in pairwise(
            [*(step[2] for step in sorted(steps)), None]
        ):
            if status == DONE:
                break
            transitions[provider, status][provider, next_status] += 1
    probs = {(provider, DONE): 1.0 for provider, _ in transitions}
    for _ in range(2000):
        for state, targets in transitions.items():
            weighted_sum = sum(
                n * probs.get(target, 0) for target, n in targets.items()
            )
            probs[state] = weighted_sum / targets.total()
    return {
        state: (targets.total(), probs[state]) for state, targets in transitions.items()
    }


def assert_absorption_probabilities(result_df, rows: list[dict]) -> None:
    actual = result_df.collect()
    expected = brute_force_absorption_probabilities(rows)
    assert len(actual) == len(expected)
    for row in actual:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=1e-9, abs=0)


def test_completion_probabilities_match_brute_force(spark, setting):
    setting(HOT_KEY_ROWS_SETTING, 7)
    rows = samples.make_edge_case_events(seed=8, threads=400)
    assert_absorption_probabilities(
        compute_completion_probabilities(make_df(spark, rows)), rows
    )


def test_completion_probabilities_when_chain_is_too_large_for_one_task(spark):
    paths = [
        ("large", [LOGIN, LOGIN, FAILED, LOGIN, DONE, FAILED]),
        ("large", [FAILED, "stuck", "stuck"]),
        ("small", [LOGIN, DONE]),
    ]
    rows = [
        make_event(
            10 * n + step, status, "2025-01-01", thread_id=str(n), provider_id=provider
        )
        for n, (provider, path) in enumerate(paths)
        for step, status in enumerate(path)
    ]
    assert_absorption_probabilities(
        compute_completion_probabilities(make_df(spark, rows), core_states=1), rows
    )


def test_completion_probabilities_are_independent_of_core_size(spark):
    rows = samples.make_edge_case_events(seed=8, threads=400)
    assert_absorption_probabilities(
        compute_completion_probabilities(make_df(spark, rows), core_states=4), rows
    )


@pytest.mark.parametrize("statuses", [2_001, 5_000])
def test_completion_probability_is_one_along_long_linear_chain(spark, statuses):
    path = [*(f"step {i}" for i in range(statuses)), DONE]
    rows = [
        make_event(n, status, "2025-01-01", thread_id="long")
        for n, status in enumerate(path)
    ]
    probs = [
        row.completion_chance
        for row in compute_completion_probabilities(make_df(spark, rows)).collect()
    ]
    assert probs == [1.0] * statuses


def test_effects_match_direct_solution_on_large_ring_graph(spark):
    num_providers, attempts_per_pair = 1_025, 200
    pair_id = expr(f"id div {attempts_per_pair}")
    events_df = spark.range(2 * num_providers * attempts_per_pair).select(
        col("id").alias("event_id"),
        col("id").alias("thread_id"),
        floor(pair_id / 2).alias("account_id"),
        (ceil(pair_id / 2) % num_providers).alias("provider_id"),
        when(col("id") % attempts_per_pair < pair_id * pair_id % 191, DONE).alias(
            "status"
        ),
        lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    pairs = np.arange(2 * num_providers)
    design = np.zeros((2 * num_providers, 2 * num_providers))
    rates = pairs * pairs % 191 / attempts_per_pair
    design[pairs, pairs // 2] = design[
        pairs, num_providers + (pairs + 1) // 2 % num_providers
    ] = 1
    system = attempts_per_pair * design.T @ design + 10 * np.eye(2 * num_providers)
    expected = rates.mean() + np.linalg.solve(
        system, attempts_per_pair * design.T @ (rates - rates.mean())
    )
    actual = sorted(effects.fit_account_provider_effects(events_df).collect())
    assert [row.adjusted_success for row in actual] == pytest.approx(expected, abs=1e-9)


def test_effects_match_ridge_regression(spark, awkward_data):
    attempts = (
        run_sql(load_sql("attempts"), awkward_data)
        .to_pandas()
        .dropna(subset="account_id")
    )
    design = pd.concat(
        {
            kind: pd.get_dummies(attempts[f"{kind}_id"])
            for kind in ("account", "provider")
        },
        axis=1,
    )
    x = design.to_numpy(float)
    y = attempts["succeeded"].to_numpy(float)
    coefficients = np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (y - y.mean())
    )
    metrics = np.column_stack([x.sum(axis=0), y @ x, y.mean() + coefficients])
    expected = dict(zip(design.columns, metrics, strict=True))

    events_df = read_events(spark, awkward_data)
    rows = effects.fit_account_provider_effects(events_df).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=1e-9)


def test_correlations_are_independent_of_block_size(spark, medium_data):
    result_df = provider_failure_correlation(
        read_events(spark, medium_data), providers_per_block=3
    )
    assert_same_rows(
        result_df, run_sql(load_sql("provider_failure_correlation"), medium_data)
    )


@pytest.mark.parametrize("broadcast_values", [classifier.BROADCAST_VALUES, 1])
def test_classifier_scores_unseen_and_null_categories(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(classifier, "BROADCAST_VALUES", broadcast_values)
    schema = build_schema(kind=STRING, label=BOOLEAN)
    positive_counts = {"a": 9, None: 1}
    rows = [
        {"kind": kind, "label": n < positive_counts[kind]}
        for kind in positive_counts
        for n in range(10)
    ]
    model = BinaryClassifier(make_df(spark, rows * 5, schema), "label", [], ["kind"])
    test_df = make_df(spark, [{"kind": kind} for kind in ("a", None, "unseen")], schema)
    probs = dict(model.score(test_df, "chance").select("kind", "chance").collect())
    assert probs == pytest.approx({"a": 0.9, None: 0.1, "unseen": 0.5}, abs=0.05)


def brier_skill_score(probs: pd.Series, labels: pd.Series, base_rate: float) -> float:
    return 1 - ((probs - labels) ** 2).mean() / ((base_rate - labels) ** 2).mean()


def test_attempt_success_beats_base_rate(spark, medium_data):
    attempts = (
        run_sql(load_sql("attempts"), medium_data).to_pandas().set_index("thread_id")
    )
    scored = (
        predictions.attempt_success_model(spark, medium_data)
        .toPandas()
        .set_index("thread_id")
    )
    test_labels = attempts.succeeded[attempts.created_at >= MODEL_SPLIT]
    assert scored.succeeded.sort_index().equals(test_labels.sort_index())
    assert scored.success_chance.between(0, 1).all()
    base_rate = attempts.succeeded[attempts.created_at < MODEL_SPLIT].mean()
    assert brier_skill_score(scored.success_chance, scored.succeeded, base_rate) > 0.08


def test_attempt_success_does_not_leak_own_or_simultaneous_statuses(spark):
    history = samples.make_edge_case_events(seed=9, threads=200)
    split_time = datetime(2025, 5, 1)

    def predict(status: str) -> dict:
        events_df = make_df(
            spark,
            [
                *history,
                make_event(-1, status, split_time),
                make_event(-2, status, split_time),
            ],
        )
        return dict(
            predict_attempt_success(events_df, split_time).drop("succeeded").collect()
        )

    assert predict(DONE) == pytest.approx(predict(FAILED))


def test_session_expiry_beats_base_rate_without_leaking_session_end(spark, medium_data):
    sessions_df = materialize(report.valid_sessions(spark, medium_data))
    sessions_pdf = sessions_df.toPandas()
    expired_early = sessions_pdf.next_login_time - sessions_pdf.login_time <= timedelta(
        hours=168
    )
    in_test_set = sessions_pdf.login_time.between(
        "2025-03-01", "2025-03-25", inclusive="left"
    )

    def predict(df) -> pd.DataFrame:
        scored_df = predict_session_expiry(df, MODEL_SPLIT, LOG_END)
        return scored_df.orderBy("user_id", "provider_id", "login_time").toPandas()

    scored = predict(sessions_df)
    assert (len(scored), scored.expired_early.sum()) == (
        in_test_set.sum(),
        expired_early[in_test_set].sum(),
    )
    assert scored.expiry_chance.between(0, 1).all()
    base_rate = expired_early[sessions_pdf.login_time < "2025-02-22"].mean()
    assert (
        brier_skill_score(scored.expiry_chance, scored.expired_early, base_rate) > 0.25
    )

    is_before_split = col("login_time") < timestamp_literal(MODEL_SPLIT)
    end_cols = ("next_login_time", "session_hours")
    masked = predict(
        sessions_df.withColumns({c: when(is_before_split, col(c)) for c in end_cols})
    )
    is_first = ~scored.duplicated(["user_id", "provider_id"])
    assert list(masked.expiry_chance[is_first]) == pytest.approx(
        list(scored.expiry_chance[is_first])
    )


def test_dropout_ranks_churned_users_higher_without_leakage(spark, medium_data):
    attempts = (
        run_sql(load_sql("attempts"), medium_data).to_pandas().dropna(subset="user_id")
    )

    def get_active_pairs(start: str, end: str) -> set[tuple]:
        period = attempts[attempts.created_at.between(start, end, inclusive="left")]
        return set(zip(period.user_id, period.provider_id, strict=True))

    threads_df = report.final_thread_status(spark, medium_data)
    rows = predict_dropout(threads_df, MODEL_SPLIT).collect()
    retained = get_active_pairs("2025-03-01", "2025-03-29")
    labels = [
        (*pair, pair not in retained)
        for pair in get_active_pairs("2025-02-01", "2025-03-01")
    ]
    assert sorted(row[:3] for row in rows) == sorted(labels)
    pos_scores, neg_scores = (
        [r.dropout_chance for r in rows if r.dropped_out == label]
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2 > 0.75

    history_df = threads_df.where(col("created_at") < timestamp_literal(MODEL_SPLIT))
    history_only = {
        row[:2]: row.dropout_chance
        for row in predict_dropout(history_df, MODEL_SPLIT).collect()
    }
    assert history_only == pytest.approx({row[:2]: row.dropout_chance for row in rows})


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_data):
    attempts = run_sql(load_sql("attempts"), medium_data).to_pylist()
    counts = Counter((row["provider_id"], row["attempt_date"]) for row in attempts)
    known_providers = {
        provider for provider, day in counts if day and day < FORECAST_START
    }
    threads_df = report.final_thread_status(spark, medium_data)
    rows = forecast.forecast_provider_volume(threads_df, FORECAST_START).collect()

    days = [FORECAST_START + timedelta(days=offset) for offset in range(14)]
    assert sorted(row[:2] for row in rows) == [
        (p, day) for p in sorted(known_providers) for day in days
    ]
    for provider, day, actual, baseline, predicted in rows:
        baseline_day = days[days.index(day) % 7] - timedelta(days=7)
        assert (actual, baseline) == (
            counts[provider, day],
            counts[provider, baseline_day],
        )
        assert predicted >= 0
    abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert abs_error < 0.9 * sum(abs(row.baseline - row.actual) for row in rows)

    history_df = threads_df.where(col("created_at") < FORECAST_START)
    history_only = forecast.forecast_provider_volume(
        history_df, FORECAST_START
    ).collect()
    assert [r.forecast for r in sorted(history_only)] == pytest.approx(
        [r.forecast for r in sorted(rows)]
    )


def test_forecast_uses_earliest_days_but_is_robust_to_outlier_date(spark):
    days = pd.date_range("2025-01-01", "2025-03-17").to_pydatetime()
    events = [
        make_event(n, DONE, day, provider_id=f"p{n % 2}")
        for n, day in enumerate(days.repeat(10))
    ]

    def predict(rows: list[dict]) -> float:
        result_df = forecast.forecast_provider_volume(
            make_df(spark, rows), FORECAST_START
        )
        return min(result_df.collect()).forecast

    assert predict(events) == pytest.approx(5)
    assert predict(events[:10] + events[11:50:2] + events[50:]) < 4.999
    assert predict([*events, make_event(-1, DONE, "1970-01-01")]) == pytest.approx(
        5, rel=0.02
    )


def test_forecast_beats_seasonal_naive_baseline_at_high_volume(spark):
    rng = np.random.default_rng(1)
    days = np.arange(-76, 14)
    seasonality = np.where(days % 7 < 4, 1, rng.uniform(0.3, 0.7, (60, 1)))
    base_volume = rng.lognormal(6.5, 0.8, (60, 1)) * seasonality * (1 + days / 100)
    counts = rng.poisson(base_volume * rng.lognormal(0, 0.08, base_volume.shape))
    daily_counts = [
        (str(i), int(days[j]), int(n)) for (i, j), n in np.ndenumerate(counts) if n
    ]
    events_df = (
        spark.createDataFrame(daily_counts, "provider_id string, day int, attempts int")
        .withColumn("event_id", explode(sequence(lit(1), "attempts")))
        .withColumn("thread_id", xxhash64("provider_id", "day", "event_id"))
        .withColumn(
            "created_at", date_add(lit(FORECAST_START), "day").cast("timestamp_ntz")
        )
        .withColumn("status", lit(DONE))
    )
    result = forecast.forecast_provider_volume(events_df, FORECAST_START).toPandas()
    assert result.actual.sum() > 500_000
    assert (result.forecast - result.actual).abs().sum() < (
        result.baseline - result.actual
    ).abs().sum()


def test_global_curve_follows_trend_and_ignores_spike():
    days = np.arange(56 + forecast.HORIZON_DAYS)
    expected = (1000 + 4 * days) * np.where(days % 7 < 5, 1.0, 0.4)
    observed = expected[:56].copy()
    observed[:7], observed[45] = 0, 20_000
    assert forecast.fit_global_curve(observed)[-14:] == pytest.approx(
        expected[-14:], rel=0.02
    )


def test_clusters_explain_most_of_the_variance(spark, medium_data):
    result = predictions.provider_profile_clusters(spark, medium_data).toPandas()
    shares = result[list(clusters.SHARE_COLUMNS)]
    residuals = shares - shares.groupby(result.cluster_no).transform("mean")
    assert set(result.cluster_no) == set(range(5))
    assert result.attempts.min() >= 20
    assert list(result.distance) == pytest.approx(np.linalg.norm(residuals, axis=1))
    assert (result.distance**2).sum() < 0.5 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(spark, distinct):
    shares = [0.1] * 40 + [0.1 + n * 1e-12 for n in range(distinct)]
    schema = build_schema(**dict.fromkeys(clusters.SHARE_COLUMNS, DOUBLE))
    profiles_df = make_df(
        spark,
        [dict.fromkeys(clusters.SHARE_COLUMNS, share) for share in shares],
        schema,
    )
    assignments = set(
        clusters.cluster_profiles(profiles_df)["success_share", "cluster_no"].collect()
    )
    assert len(assignments) == distinct
    assert {cluster_no for _, cluster_no in assignments} == set(range(min(distinct, 5)))


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = np.random.default_rng(0)
    injected = {
        date(2025, 2, 4): "hours",
        date(2025, 2, 12): "providers",
        date(2025, 2, 20): "outcomes",
        date(2025, 2, 26): "volume",
    }
    rows = []
    for day in pd.date_range("2025-01-01", "2025-03-05").to_pydatetime():
        anomaly = injected.get(day.date())
        for _ in range(
            0 if anomaly == "volume" else rng.poisson(40 if day.weekday() < 5 else 4)
        ):
            created_at = day + timedelta(
                hours=2 if anomaly == "hours" else rng.uniform(8, 18)
            )
            status = FAILED if anomaly == "outcomes" or rng.random() < 0.1 else DONE
            provider = "new" if anomaly == "providers" else f"p{rng.integers(3)}"
            rows.append(make_event(len(rows), status, created_at, provider_id=provider))
    rows += [
        make_event(-1, DONE, None),
        make_event(-2, DONE, "2025-02-01", account_id=None),
    ]

    scores = anomalies.score_account_anomalies(
        make_df(spark, rows), date(2025, 3, 5)
    ).toPandas()
    assert len(scores) == 64
    top_scores = scores.nlargest(len(injected), "anomaly_score")
    assert (
        dict(zip(top_scores.attempt_date, top_scores.main_reason, strict=True))
        == injected
    )


def test_churned_account_has_highest_anomaly_score(spark):
    days = pd.date_range("2025-01-01", periods=60).to_pydatetime()
    active_days = [("steady", day) for day in days] + [
        ("stopped", day) for day in days[:45]
    ]
    rows = [
        make_event(n, DONE, day, account_id=account)
        for n, (account, day) in enumerate(active_days * 30)
    ]
    scores = anomalies.score_account_anomalies(
        make_df(spark, rows), days[-1].date()
    ).toPandas()
    assert len(scores) == 2 * 60
    (top_row,) = scores.nlargest(1, "anomaly_score").itertuples()
    assert (top_row.account_id, top_row.attempts, top_row.main_reason) == (
        "stopped",
        0,
        "volume",
    )
    assert top_row.volume_score < -10
