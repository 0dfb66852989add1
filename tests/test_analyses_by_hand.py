"""Test each analysis on small synthetic boundary cases against hand-computed results."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from itertools import chain

import pytest

from fetchlens.plans.catalog import get_named_queries
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import BLOCKED, CAPTCHA, DONE, FAILED, LOGIN

CUSTOMER = "customer_live"


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(f"2025-{text}")


def day(text: str) -> date:
    return parse_timestamp(text).date()


def events(
    status: str | None, time: str | None = "01-01", count: int = 1, **other
) -> list[tuple]:
    return [(status, time and parse_timestamp(time), other)] * count


def make_thread_events(thread_id: str, *steps: tuple[str, str], **other) -> list[tuple]:
    return [
        event for step in steps for event in events(*step, thread_id=thread_id, **other)
    ]


TWO_THREADS = [
    make_thread_events(
        "a", (LOGIN, "01-01"), (LOGIN, "01-01"), (DONE, "01-01 00:00:01.5")
    ),
    make_thread_events("b", (LOGIN, "01-01"), (DONE, "01-01 00:00:02.5")),
    events(FAILED),
]
# Sessions of 24 and 12 hours, an active 36-hour session, and three login prompts with no session.
THREE_SESSIONS = [
    *(events(LOGIN, time) for time in ("03-29", "03-30", "03-30 12:00")),
    *(events(DONE, time) for time in ("03-29 01:00", "03-30 00:00:30", "03-30 13:00")),
    events(FAILED, "03-30 14:00"),
    *(events(LOGIN, time, user_id="bo") for time in ("03-29", "03-31")),
    events(FAILED, "03-30", user_id="bo"),
    events(DONE, "03-31 02:00", user_id="bo"),
    events(LOGIN, "03-31", user_id="cy"),
]


def expected_cube_rows() -> list[tuple]:
    """Return every grouping set for one success with no initiator and one captcha with one."""
    by_initiator = [(None, (1, 1, 0, 0, 0, 0, 1)), ("user", (1, 0, 0, 1, 0, 0, 1))]
    rolled_up = [(None, (2, 1, 0, 1, 0, 0, 1))]
    return [
        (
            mask,
            None if mask & 8 else CUSTOMER,
            None if mask & 4 else "Alpha",
            initiator,
            None if mask & 1 else day("01-06"),
            *counts,
        )
        for mask in range(16)
        for initiator, counts in (rolled_up if mask & 2 else by_initiator)
    ]


CASES = {
    "provider_name_history": (
        [
            events(DONE, f"01-0{day_num}", provider_name=name)
            for day_num, names in {1: "BA", 3: "A", 4: "BBA", 5: [""], 6: "A"}.items()
            for name in names
        ],
        [
            ("p1", day("01-01"), day("01-04"), "A", 1),
            ("p1", day("01-04"), day("01-06"), "B", 2),
            ("p1", day("01-06"), None, "A", 3),
        ],
    ),
    "event_log_quality": (
        [
            events(DONE, thread_id="a"),
            events(DONE, thread_id="a", loaded_at=parse_timestamp("01-02")),
            events(
                " Task_Failed",
                "01-03",
                user_id=None,
                account_id="",
                loaded_at=parse_timestamp("01-01"),
            ),
            events(None, None, thread_id=None, provider_id=None),
        ],
        [
            (day("01-01"), 4, 1, 0, 1, 1, 0, 1, 1, 2, 1, 1),
            (day("01-02"), 1, 0, 1, *[0] * 8),
        ],
    ),
    "thread_conflicts": (
        [
            events(DONE, thread_id="a"),
            events(FAILED, "01-02", thread_id="a", user_id=""),
            *(events(FAILED, thread_id="b", user_id=user) for user in ("ann", None)),
            *(
                events(DONE, thread_id="c", provider_id=None, initiator=initiator)
                for initiator in "xy"
            ),
        ],
        [("a", 2, 2, 1, 1, 1, 1), ("c", 2, 1, 1, 0, 2, None)],
    ),
    "late_arrival_profile": (
        [
            events(LOGIN, "01-01", thread_id="a", loaded_at=parse_timestamp("01-02")),
            events(
                DONE,
                "01-01 01:00",
                thread_id="a",
                loaded_at=parse_timestamp("01-01 02:00:00.9"),
            ),
            events(DONE, "01-02 00:00:01.5", loaded_at=parse_timestamp("01-02")),
        ],
        [
            (day("01-01"), 2, 3600, 86400, 86400, 1, 0, 1),
            (day("01-02"), 1, -1, -1, -1, 0, 0, 0),
        ],
    ),
    "payload_reconciliation": (
        [events(DONE), events(FAILED, thread_id=None)],
        [
            (day("01-01"), "success", 1, 1, 0),
            (day("01-01"), "failed", 0, 1, 1),
            *(
                (day("01-01"), outcome, 0, 0, 0)
                for outcome in ("login", "captcha", "blocked")
            ),
        ],
    ),
    "report_history": (
        [make_thread_events("a", (FAILED, "03-23 23:59:59.999999"), (DONE, "03-24"))],
        [
            (day("03-24"), day("03-17"), 1, 0, 0, 0),
            (day("03-31"), day("03-24"), 1, 1, 1, 1),
        ],
    ),
    "outcome_cube": (
        [events(DONE, "01-07", initiator=None), events(CAPTCHA, "01-12")],
        expected_cube_rows(),
    ),
    "provider_scorecard": (
        [
            events(LOGIN),
            events(DONE, "01-01 01:00"),
            events(LOGIN, "01-01 02:30"),
            events(BLOCKED, user_id="bo", account_id="beta"),
            events(FAILED, count=3, provider_id="p2"),
            events(FAILED, provider_id="p3", account_id="my_sandbox"),
        ],
        [
            ("p1", 1, 4, 1, 2, 0, 0, 1, 2, 1, 0.25, 1, 2.5),
            ("p2", 2, 3, 0, 0, 0, 3, 0, 1, 1, 0.0, 0, None),
        ],
    ),
    "provider_rolling_success": (
        [events(DONE), events(FAILED, "01-02", 3), events(DONE, "01-10")],
        [
            ("p1", day("01-01"), 1, 1, 1, 1, 1.0),
            ("p1", day("01-02"), 3, 0, 4, 1, 0.25),
            *(
                ("p1", day(f"01-0{day_num}"), 0, 0, 4, 1, 0.25)
                for day_num in range(3, 8)
            ),
            ("p1", day("01-08"), 0, 0, 3, 0, 0.0),
            ("p1", day("01-09"), 0, 0, 0, 0, None),
            ("p1", day("01-10"), 1, 1, 1, 1, 1.0),
        ],
    ),
    "provider_incidents": (
        [
            *(
                events(DONE, count=20, provider_id=provider)
                for provider in ("half", "late", "run")
            ),
            *(
                events(status, "01-02", 3, provider_id="half")
                for status in (DONE, FAILED)
            ),
            events(DONE, "01-15", 2, provider_id="late"),
            events(FAILED, "01-15", 3, provider_id="late"),
            events(FAILED, "01-16", 5, provider_id="late"),
            events(FAILED, "01-02", 5, provider_id="run"),
            events(FAILED, "01-03", 5, provider_id="run", account_id="beta"),
            events(FAILED, "01-04", 4, provider_id="run"),
        ],
        [
            ("late", day("01-15"), day("01-15"), 5, 2, 1),
            ("run", day("01-02"), day("01-03"), 10, 0, 2),
        ],
    ),
    "provider_failure_correlation": (
        [
            events(
                FAILED if flag == "x" else DONE,
                f"01-0{day_num}",
                2,
                provider_id=provider,
            )
            for provider, failure_flags in dict(
                a="x.x.x.x", B=".x.x.x.", c="xxxxxxx", d="x.x.x."
            ).items()
            for day_num, flag in enumerate(failure_flags, start=1)
        ],
        [("B", "a", 7, -1.0)],
    ),
    "weekly_success_drivers": (
        [
            events(DONE, "01-06"),
            events(FAILED, "01-12 23:59:59"),
            events(DONE, "01-13"),
            events(FAILED, "01-13", provider_id="p2"),
        ],
        [
            (day("01-13"), "p1", 1, 2, 0.375, -0.375),
            (day("01-13"), "p2", 1, 0, 0.0, 0.0),
        ],
    ),
    "failure_slices": (
        [
            *(
                events(FAILED, count=10, provider_id=provider)
                for provider in ("twice", "small")
            ),
            events(DONE, count=10, provider_id="twice"),
            events(DONE, count=9, provider_id="small"),
            events(LOGIN, count=41),
        ],
        [("twice", None, None, None, 20, 10, 2.0)],
    ),
    "account_scorecard": (
        [
            events(LOGIN),
            events(DONE, "01-02", 2),
            events(FAILED, user_id="bo", account_id=None),
        ],
        [("acme", CUSTOMER, 3, 2, 1, 1, parse_timestamp("01-02"), 1.5, 1)],
    ),
    "worst_providers_per_account": (
        [
            events(None),
            *(
                events(FAILED, provider_id=provider)
                for provider in ("p2", "p3", "p4", "p4")
            ),
            events(DONE, provider_id="p4"),
            events(DONE, account_id="beta"),
            events(DONE, provider_id="p2", account_id=None),
        ],
        [
            ("acme", 1, "p4", 3, 2, None),
            ("acme", 2, "p1", 1, 1, 1.0),
            ("acme", 3, "p2", 1, 1, None),
        ],
    ),
    "account_cohort_retention": (
        [
            events(DONE, "01-12 23:59:59"),
            events(DONE, "01-20"),
            events(DONE, "01-06", account_id="beta"),
            events(FAILED, "01-13", account_id="beta"),
        ],
        [
            (CUSTOMER, day("01-06"), week, 2, retained, retained / 2)
            for week, retained in enumerate([2, 0, 1])
        ],
    ),
    "active_users_rolling": (
        [events(DONE, count=2), events(FAILED, "01-08", user_id="bo")],
        [
            (CUSTOMER, day("01-01"), 1, 1, 1),
            *((CUSTOMER, day(f"01-0{day_num}"), 0, 1, 1) for day_num in range(2, 8)),
            (CUSTOMER, day("01-08"), 1, 1, 2),
        ],
    ),
    "status_transitions": (
        TWO_THREADS,
        [(LOGIN, LOGIN, 1, 1, 1 / 3, 0.0), (LOGIN, DONE, 2, 2, 2 / 3, 2.0)],
    ),
    "thread_paths": (
        TWO_THREADS,
        [(f"{LOGIN} > {DONE}", 2, 2 / 3, 1), (FAILED, 1, 1 / 3, 2)],
    ),
    "completion_latency": (TWO_THREADS, [("p1", "user", 2, 1500, 2500, 2500)]),
    "hidden_obstacles": (
        [
            make_thread_events(
                "a",
                (CAPTCHA, "01-01"),
                (LOGIN, "01-02"),
                (DONE, "01-03"),
                (FAILED, "01-04"),
            ),
            make_thread_events("b", (BLOCKED, "01-01"), (DONE, "01-01")),
        ],
        [("p1", 2, 1, 1, 1, 0, 0, 1)],
    ),
    "unresolved_attempts": (
        [
            events("task_started", "03-31 23:00", thread_id="a"),
            events(DONE, thread_id="a", provider_id=None),
            events("task_started", "03-31 23:00:00.000001"),
            events(None, None, thread_id="b"),
        ],
        [
            ("a", "p1", "acme", "task_started", parse_timestamp("03-31 23:00"), 60, 2),
            ("b", "p1", "acme", None, None, None, 1),
        ],
    ),
    "retry_success_by_wait": (
        [
            events(FAILED),
            events(FAILED, "01-01 00:59:59"),
            events(DONE, "01-01 01:59:59"),
            events(BLOCKED, "01-02"),
            events(CAPTCHA, "01-03"),
        ],
        [
            ("p1", FAILED, "under_hour", 1, 0),
            ("p1", FAILED, "under_day", 1, 1),
            ("p1", BLOCKED, "longer", 1, 0),
            ("p1", CAPTCHA, "never", 1, 0),
        ],
    ),
    "failure_streaks": (
        [
            events(FAILED),
            events(None, "01-02"),
            *(events(status, "02-01") for status in (LOGIN, DONE, FAILED, FAILED)),
        ],
        [
            (
                1,
                "ann",
                "p1",
                parse_timestamp("01-01"),
                parse_timestamp("02-01"),
                3,
                parse_timestamp("02-01"),
            )
        ],
    ),
    "outcomes_by_login_age": (
        [
            events(LOGIN, count=2),
            events(DONE),
            events(DONE, "01-01 23:59"),
            events(LOGIN, "01-02"),
        ],
        [("p1", None, 3, 1, 2), ("p1", 0, 1, 1, 0), ("p1", 1, 1, 0, 1)],
    ),
    "connection_health": (
        [
            events(status, user_id=user)
            for user, tied_statuses in {
                "a": (LOGIN, DONE),
                "b": (DONE, FAILED),
                "c": (FAILED, DONE),
            }.items()
            for status in tied_statuses
        ],
        [
            (
                "a",
                "p1",
                "acme",
                parse_timestamp("01-01"),
                DONE,
                parse_timestamp("01-01"),
                parse_timestamp("01-01"),
                0,
                "needs_login",
            ),
            (
                "b",
                "p1",
                "acme",
                parse_timestamp("01-01"),
                FAILED,
                parse_timestamp("01-01"),
                None,
                0,
                "failing",
            ),
            (
                "c",
                "p1",
                "acme",
                parse_timestamp("01-01"),
                DONE,
                parse_timestamp("01-01"),
                None,
                0,
                "healthy",
            ),
        ],
    ),
    "provider_session_lengths": (
        THREE_SESSIONS,
        [("Alpha", CUSTOMER, 3, 1, 1, 12.0, 24.0, 36.0, 1, 2, 0, 0)],
    ),
    "session_survival": (
        THREE_SESSIONS,
        [("p1", 12.0, 3, 1, 2 / 3), ("p1", 24.0, 2, 1, 1 / 3)],
    ),
    "live_sessions_daily": (
        THREE_SESSIONS,
        [
            ("p1", day("03-29"), 0, 1, 0, None),
            ("p1", day("03-30"), 1, 2, 2, 1.0),
            ("p1", day("03-31"), 1, 0, 0, 0.0),
        ],
    ),
    "login_recovery_funnel": (THREE_SESSIONS, [("p1", 6, 5, 4, 3, 3600)]),
    # Among thread IDs "a" to "f", "a" has the largest hash (ca97...).
    "thread_review_sample": (
        [
            *(events(DONE, thread_id=thread_id) for thread_id in "abcdef"),
            events(None, thread_id="g"),
        ],
        [
            *(
                (thread_id, event_id, "p1", "success", 6, 1.2)
                for event_id, thread_id in enumerate("bcdef", 2)
            ),
            ("g", 7, "p1", "other", 1, 1.0),
        ],
    ),
    "linked_account_groups": (
        [
            events(DONE, user_id=user, account_id=account)
            for user, accounts in {
                "ann": ["b", "sandbox"],
                "bo": ["sandbox", "Z"],
                None: "ab",
            }.items()
            for account in accounts
        ],
        [
            *((account, "Z", 3, 2, True) for account in ("b", "sandbox", "Z")),
            ("a", "a", 1, 0, False),
        ],
    ),
    "provider_identity_groups": (
        [
            events(DONE, provider_name="Émile"),
            events(FAILED, provider_id="p2", provider_name=" éMILE "),
            events(DONE, provider_id="p2", provider_name="New", thread_id=None),
            events(DONE, provider_id="p3", provider_name="new"),
            events(DONE, provider_id="p4", provider_name=" "),
            events(FAILED, provider_id="p5", provider_name=""),
        ],
        [
            *((provider, "p1", 3, 3, 2) for provider in ("p1", "p2", "p3")),
            ("p4", "p4", 1, 1, 1),
            ("p5", "p5", 1, 1, 0),
        ],
    ),
    "attempt_concurrency": (
        [
            make_thread_events("a", (LOGIN, "01-01 23:00"), (DONE, "01-02")),
            events(DONE, "01-02", provider_id=None),
            events(DONE, "01-01 23:30"),
        ],
        [
            *(
                (provider, day("01-01"), 2, 2, parse_timestamp("01-01 23:30"), 3600.0)
                for provider in ("p1", None)
            ),
            ("p1", day("01-02"), 1, 1, parse_timestamp("01-02"), 0.0),
            (None, day("01-02"), 2, 2, parse_timestamp("01-02"), 0.0),
        ],
    ),
    "segment_rule_impact": (
        [
            events(DONE, account_id="ownco_demo"),
            *(
                events(FAILED, account_id=account)
                for account in ("sandbox_café_%", "OwnCo_ownco", "acme")
            ),
        ],
        [
            (5, "internal", 0, 0, 0, 0, 0),
            (10, "internal", 1, 1, 1, 1, 1),
            (20, "internal", 1, 1, 0, 0, 0),
            (25, "internal", 1, 0, 0, 0, 0),
            (30, "own_live", 2, 1, 1, 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected cases concurrently. Event IDs start at 1; the first event is duplicated."""

    def run_case(name: str, data_dir):
        numbered_events = enumerate(chain(*CASES[name][0]), start=1)
        log = [
            samples.make_event(n, status, time, **other)
            for n, (status, time, other) in numbered_events
        ]
        tables = {"attempt_events": log + log[:1], "segment_rules": samples.RULES}
        return get_named_queries()[name](
            spark, samples.write_tables(data_dir, **tables)
        ).toArrow()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_analysis_matches_hand_computed_rows(results, name):
    actual = results[name].result()
    expected = [
        dict(zip(actual.column_names, row, strict=True)) for row in CASES[name][1]
    ]
    assert_same_rows(actual, actual.from_pylist(expected, actual.schema))
