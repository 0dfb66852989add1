"""Tests for the report logic, using inputs small enough to verify by hand."""

import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from fetchlens.analytics.report_audit import row_cap_bias
from fetchlens.report import exports, payloads, rates, segments, sessions, threads
from fetchlens.sources.schemas import EXPORTS, SEGMENT_RULES
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import (
    BLOCKED,
    CAPTCHA,
    DONE,
    FAILED,
    LOGIN,
    RECONNECT,
    make_event,
    make_df,
)

AS_OF = datetime(2024, 1, 2)


@pytest.fixture(scope="module")
def log(spark):
    return make_df(
        spark,
        [
            make_event(1, DONE, "2024-01-01 10:00", thread_id="completed, then failed"),
            make_event(
                2, FAILED, "2024-01-02 10:00", thread_id="completed, then failed"
            ),
            make_event(3, LOGIN, "2024-01-01 11:00", thread_id="latest wins"),
            make_event(4, CAPTCHA, "2024-01-01 11:05", thread_id="latest wins"),
            make_event(5, RECONNECT, "2024-01-01 12:00", thread_id="no provider"),
            make_event(
                6, DONE, "2024-01-01 12:05", thread_id="no provider", provider_id=None
            ),
            make_event(7, DONE, "2024-01-01 23:59", thread_id="completed twice"),
            make_event(8, DONE, "2024-01-02 00:01", thread_id="completed twice"),
            make_event(9, None, "2024-01-02 08:00"),
            make_event(10, FAILED, "2024-01-02 09:00", thread_id="tie"),
            make_event(11, BLOCKED, "2024-01-02 09:00", thread_id="tie"),
            make_event(12, DONE, "2024-01-02 13:00", thread_id="no user", user_id=None),
            make_event(13, FAILED, "2024-01-02 13:05", thread_id="no user"),
            make_event(14, FAILED, "2024-01-02 14:00", initiator=None),
            make_event(15, FAILED, "2024-01-02 15:00", thread_id=None, initiator=None),
            make_event(16, BLOCKED, "2024-01-01 09:00", thread_id=None),
            make_event(17, BLOCKED, None, thread_id="latest wins"),
        ],
    )


def ids(df) -> list[int]:
    return sorted(row.event_id for row in df.collect())


def test_rates_and_sessions_deduplicate_threads_independently(log):
    assert ids(threads.final_threads(log)) == [1, 4, 5, 8, 9, 11, 12, 14, 15]
    assert ids(threads.session_threads(log)) == [1, 4, 5, 8, 9, 11, 13, 14, 15]


def test_thread_deduplication_is_idempotent(log):
    deduped_df = threads.final_threads(log)
    assert_same_rows(threads.final_threads(deduped_df.union(deduped_df)), deduped_df)


def test_daily_rates_values_and_sort_order(log):
    sorted_df = rates.compute_daily_outcome_rates(log).orderBy(
        *rates.daily_sort_order()
    )
    assert [row[2:] for row in sorted_df.collect()] == [
        (date(2024, 1, 2), "user", 4, 0.0, 50.0, 0.0, 0.0, 25.0),
        (date(2024, 1, 1), "user", 3, 33.33, 33.33, 33.33, 0.0, 0.0),
        (date(2024, 1, 2), None, 1, 0.0, 0.0, 0.0, 200.0, 0.0),
    ]


def test_group_with_only_null_thread_id_has_null_rates(spark):
    daily_df = rates.compute_daily_outcome_rates(
        make_df(spark, [make_event(1, DONE, None, thread_id=None)])
    )
    payload_df = payloads.build_daily_payload(daily_df, samples.make_rules_df(spark))
    assert payload_df.select(*payloads.DAILY_COUNT_COLUMNS).collect() == [
        (0, *[None] * 5)
    ]
    assert payloads.compute_overall_summary(payload_df).collect() == [(1, 0, 0, 0.0)]


def test_overall_success_is_weighted_by_attempts(spark, log):
    payload_df = payloads.build_daily_payload(
        rates.compute_daily_outcome_rates(log), samples.make_rules_df(spark)
    )
    assert payloads.compute_overall_summary(payload_df).collect() == [(3, 8, 3, 37.5)]


def test_row_cap_inflates_success_rate(log):
    (bias_row,) = row_cap_bias(
        rates.compute_daily_outcome_rates(log), caps=[2]
    ).collect()
    assert bias_row == pytest.approx((2, 2, 1, 7, 3, 300 / 7, 37.5))


# Maps each user to an event timeline (lowercase letters use a second provider with the same name)
# and expected stats: sessions, active sessions, mean/min/max/median hours, attempts and successes.
TIMELINES = {
    "closed": ("L00:00 C01:00 F02:00 R03:00", (1, 0, 3.0, 3.0, 3.0, 3.0, 2.0, 1.0)),
    "no success": ("L00:00 F01:00 L02:00", None),
    "active, used once": ("L00:00 C01:00", None),
    "active, used twice": (
        "L00:00 C01:00 F02:00",
        (1, 1, 24.0, 24.0, 24.0, 24.0, 2.0, 1.0),
    ),
    "strict bounds": ("L00:00 C00:00 C02:00 L02:00", None),
    "two whole minutes": ("L00:00:50 C00:01 L00:03:10", None),
    "three minutes": ("L00:00 C00:01 L00:03", (1, 0, 0.1, 0.1, 0.1, 0.1, 1.0, 1.0)),
    "tied prompts": (
        "C00:00 L01:00 R01:00 C02:00 L03:00",
        (1, 0, 2.0, 2.0, 2.0, 2.0, 1.0, 1.0),
    ),
    "lower median": (
        "L00:00 C00:30 L01:00 C02:00 L03:00 C04:00 L06:00 C07:00 F08:00 L10:00",
        (4, 0, 2.5, 1.0, 4.0, 2.0, 1.3, 1.0),
    ),
    "shared name": (
        "L00:00 C01:00 L02:00 l00:30 c03:00 c04:00",
        (2, 1, 12.8, 2.0, 23.5, 2.0, 1.5, 1.5),
    ),
}


def test_session_statistics(spark):
    status_by_code = {"L": LOGIN, "R": RECONNECT, "C": DONE, "F": FAILED}
    steps = [
        (user, step)
        for user, (timeline, _) in TIMELINES.items()
        for step in timeline.split()
    ]
    events = [
        make_event(
            event_id,
            status_by_code[step[0].upper()],
            f"2024-01-01 {step[1:]}",
            user_id=user,
            provider_id="p1" if step[0].isupper() else "p2",
        )
        for event_id, (user, step) in enumerate(steps)
    ]
    stats_df = sessions.session_stats(
        sessions.valid_sessions(make_df(spark, events), AS_OF)
    )
    expected = {user: stats for user, (_, stats) in TIMELINES.items() if stats}
    assert {row.user_id: row[3:] for row in stats_df.collect()} == expected


def test_login_intervals_of_hot_key_are_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    events = [
        make_event(n, [LOGIN, DONE][n % 2], AS_OF - timedelta(minutes=n))
        for n in range(6000)
    ]
    intervals_df = sessions.login_intervals(make_df(spark, events), AS_OF)
    partition_sizes = Counter(intervals_df.select(spark_partition_id()).collect())
    assert partition_sizes.total() == 3000
    assert max(partition_sizes.values()) < 3000 / 4


def test_log_compaction_preserves_report_results(spark):
    full_df = make_df(spark, samples.make_edge_case_events(seed=2, threads=300))
    compacted_df = threads.compact_log(full_df)
    as_of = datetime(2025, 4, 1)
    assert_same_rows(threads.compact_log(compacted_df), compacted_df)
    assert_same_rows(
        rates.compute_daily_outcome_rates(compacted_df),
        rates.compute_daily_outcome_rates(full_df),
    )
    assert_same_rows(
        *(sessions.valid_sessions(df, as_of) for df in (compacted_df, full_df))
    )


@pytest.mark.parametrize("idle_rules", [0, segments.MAX_INLINE_RULES])
def test_account_segments_below_and_above_inline_rule_limit(spark, idle_rules):
    expected = {
        "ownco_demo": ("internal", 10),
        "OWNCO_DEMO": ("own_live", 30),
        "ownco_demo ": ("own_live", 30),
        "OwnCo_Sandbox": ("internal", 20),
        "CAFÉ_%": ("internal", 25),
        "café_no_wildcards": ("customer_live", None),
        "acme": ("customer_live", None),
        "": ("customer_live", None),
        None: (None, None),
    }
    non_matching_rules = [
        {
            "rule_no": 100 + n,
            "match_kind": "contains",
            "match_text": f"#{n}",
            "seg": "internal",
        }
        for n in range(idle_rules)
    ]
    events_df = make_df(
        spark, [make_event(0, DONE, None, account_id=account) for account in expected]
    )
    segments_df = segments.get_account_segments(
        events_df, make_df(spark, samples.RULES + non_matching_rules, SEGMENT_RULES)
    )
    assert segments_df.count() == len(expected)
    assert {row.account_id: row[1:] for row in segments_df.collect()} == expected


def drop_key(key: str, item: dict) -> dict:
    return {name: value for name, value in item.items() if name != key}


def test_invalid_rate_export_is_rejected_entirely_with_reason(spark):
    valid_item = samples.rate_object(
        account_id=None, ATTEMPTS="10001", SUCCESS="50.0", extra={"a": 1}
    )
    # Synthetic responses, deliberately corrupted for this test.
    invalid_cases = [
        (None, None, "no response"),
        ('[{"account_id":"cut', None, "no complete JSON array"),
        ([valid_item, 7], 1, "not an object"),
        (
            [valid_item, valid_item, drop_key("initiator", valid_item)],
            2,
            "initiator is absent",
        ),
        ([drop_key("SUCCESS", valid_item) | {"success": "1"}], 0, "SUCCESS is absent"),
        ([valid_item | {"ATTEMPTS": "2.5"}, 7], 0, "ATTEMPTS is no usable number"),
        (
            [valid_item, valid_item | {"CAPTCHA": None}],
            1,
            "CAPTCHA is no usable number",
        ),
    ]
    contents = [
        *(content for content, *_ in invalid_cases),
        [],
        [valid_item, valid_item],
    ]
    exports_df = make_df(
        spark, [samples.make_export(*args) for args in enumerate(contents)], EXPORTS
    )

    rejected_df = exports.find_rejected_rate_exports(exports_df)
    assert sorted(rejected_df.collect()) == [
        (export_id, *case[1:]) for export_id, case in enumerate(invalid_cases)
    ]
    payload_df = exports.daily_payload_from_exports(
        exports_df, samples.make_rules_df(spark)
    )
    assert sorted(
        payload_df.select("export_id", "pos", "aid", "a", "s", "seg").collect()
    ) == [
        (8, 0, None, 10001, 5000, None),
        (8, 1, None, 10001, 5000, None),
    ]


def test_malformed_session_rows_are_skipped_individually(spark):
    valid_item = samples.session_object(
        user_id=None, avg_hours="0.35", active_sessions="0"
    )
    invalid_fields = [{"sessions": "1.5"}, {"avg_hours": "abc"}, {"p50_hours": None}]
    invalid_fields += [{"min_hours": str(math.inf)}]
    items = [
        valid_item,
        *(valid_item | field for field in invalid_fields),
        drop_key("account_id", valid_item),
        "text",
        valid_item,
    ]
    exports_df = make_df(spark, [samples.make_export(1, items)], EXPORTS)
    payload_df = exports.session_payload_from_exports(
        exports_df, samples.make_rules_df(spark)
    )
    actual = sorted(payload_df.select("pos", "uid", "avg", "active").collect())
    assert actual == [(0, None, 0.3, False), (7, None, 0.3, False)]


def test_non_object_item_and_duplicate_key_do_not_drop_valid_items(spark):
    # Synthetic response, deliberately corrupted for this test.
    valid_json = json.dumps(samples.session_object())
    content = f'[{valid_json}, 7, {valid_json[:-1]}, "other": "1", "other": "2"}}]'
    exports_df = make_df(spark, [samples.make_export(1, content)], EXPORTS)
    payload_df = exports.session_payload_from_exports(
        exports_df, samples.make_rules_df(spark)
    )
    assert sorted(row.pos for row in payload_df.collect()) == [0, 2]
