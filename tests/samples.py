"""Test data builders. All IDs, names and corrupted texts are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fetchlens.report.exports import RATE_FIELDS, SESSION_FIELDS
from fetchlens.sources import schemas
from fetchlens.sources.feed import LINE_KEYS

DONE = "task_completed"
FAILED = "task_failed"
BLOCKED = "url_blocked"
LOGIN = "login_requested"
RECONNECT = "reconnect_requested"
CAPTCHA = "captcha_requested"

TABLE_SCHEMAS = {
    "attempt_events": schemas.EVENT_LOG,
    "event_feed": schemas.EVENT_FEED,
    "rate_exports": schemas.EXPORTS,
    "session_exports": schemas.EXPORTS,
    "segment_rules": schemas.SEGMENT_RULES,
}
RULES = [
    {"rule_no": 30, "match_kind": "contains", "match_text": "ownco", "seg": "own_live"},
    {
        "rule_no": 10,
        "match_kind": "equals",
        "match_text": "ownco_demo",
        "seg": "internal",
    },
    {
        "rule_no": 20,
        "match_kind": "contains",
        "match_text": "sandbox",
        "seg": "internal",
    },
    {"rule_no": 25, "match_kind": "contains", "match_text": "é_%", "seg": "internal"},
    {"rule_no": 5, "match_kind": "like", "match_text": "acme", "seg": "internal"},
]


def make_event(
    event_id: int, status: str | None, created_at: str | datetime | None, **other
) -> dict:
    """Build an event with its own thread ID and a default user, account and provider."""
    if isinstance(created_at, str):
        created_at = datetime.fromisoformat(created_at)
    return {
        "event_id": event_id,
        "thread_id": f"thread-{event_id}",
        "user_id": "ann",
        "account_id": "acme",
        "provider_id": "p1",
        "provider_name": "Alpha",
        "status": status,
        "initiator": "user",
        "created_at": created_at,
        "loaded_at": created_at or datetime(2025, 1, 1),
        **other,
    }


def make_feed_line(
    line_id: int, event: dict, received_at: datetime = datetime(2025, 4, 1)
) -> dict:
    """Build a raw feed row with the event serialized as its JSON payload."""
    values = {key: event[column] for key, column in LINE_KEYS.items()}
    values["createdAt"] = values["createdAt"] and f"{values['createdAt'].isoformat()}Z"
    return {
        "line_id": line_id,
        "event_id": event["event_id"],
        "received_at": received_at,
        "raw_json": json.dumps(values),
    }


def make_export(export_id: int, payload: list | str | None, month: int = 10) -> dict:
    raw_json = json.dumps(payload) if isinstance(payload, list) else payload
    return {
        "export_id": export_id,
        "exported_at": datetime(2024, month, 1),
        "raw_json": raw_json,
    }


def rate_object(**values) -> dict:
    return {field.key: "20" if field.parse else "x" for field in RATE_FIELDS} | values


def session_object(**values) -> dict:
    return {field.key: "1" if field.parse else "x" for field in SESSION_FIELDS} | values


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.EVENT_LOG
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_rules_df(spark: SparkSession) -> DataFrame:
    return make_df(spark, RULES, schemas.SEGMENT_RULES)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all five input tables as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_events(seed: int, threads: int, first_id: int = 0) -> list[dict]:
    """Generate a shuffled event log with coarse timestamps, so many tie or fall exactly on a boundary."""
    rng = random.Random(seed)
    accounts_by_user = {
        "ann": ["acme", "acme ", "ACME"],
        "bo": ["ownco_demo", "OWNCO_DEMO"],
        "cy": ["QA_Sandbox", "CAFÉ_%", "ACME"],
        "": ["", "～", "\U0001f600"],
    }
    provider_names = {
        "p1": ["Alpha", "Alpha", "alpha "],
        "p2": ["ALPHA", 'Be"ta\\\n'],
        "P2": ["", "Ünï"],
        "": ["", " "],
    }
    statuses = [DONE] * 6 + [LOGIN, RECONNECT, "task_started"] * 2
    statuses += [FAILED, BLOCKED, CAPTCHA, "", " TASK_COMPLETED"]
    event_gaps = [
        timedelta(seconds=s) for s in (0, 0, 0, 1e-6, 179.999999, 180, 3600, 86400)
    ]
    load_lags = [
        timedelta(seconds=s)
        for s in (0, 0, 1, 1, 1.5, -1.5, 3601, 86400, 86401, 900_000)
    ]

    rows = []
    for thread in range(threads):
        user = rng.choices(list(accounts_by_user), [5, 2, 2, 1])[0]
        provider = rng.choice(list(provider_names))
        event_time = datetime(2025, 3, 8) + timedelta(hours=3 * rng.randrange(8 * 26))
        event_time -= timedelta(days=rng.choices([0, 26, 52], [6, 1, 1])[0])
        in_outage = thread % 12 == 0
        if in_outage:
            provider, event_time = "p2", datetime(2025, 3, 25) + timedelta(
                hours=rng.randrange(40)
            )
        for _ in range(rng.choice([1, 1, 1, 2, 3, 6])):
            user = rng.choice(list(accounts_by_user)) if rng.random() < 0.05 else user
            event_time += rng.choice(event_gaps)
            row = {
                "thread_id": f"t{thread}" if thread % 40 else "",
                "user_id": user,
                "account_id": rng.choice(accounts_by_user[user]),
                "provider_id": provider,
                "provider_name": rng.choice(provider_names[provider]),
                "status": rng.choice([FAILED, BLOCKED] if in_outage else statuses),
                "initiator": rng.choice(["user", "user", "user", "api", ""]),
                "created_at": event_time,
            }
            row = {
                name: None if rng.random() < 0.04 else value
                for name, value in row.items()
            }
            num_deliveries = rng.choices([1, 2], [20, 1])[0]
            rows += [
                row | {"loaded_at": event_time + rng.choice(load_lags)}
                for _ in range(num_deliveries)
            ]
    rng.shuffle(rows)
    rows = [row | {"event_id": first_id + i} for i, row in enumerate(rows)]
    return rows + rng.sample(rows, len(rows) // 10)


def _make_edge_case_feed(
    rng: random.Random, log: list[dict], threads: int
) -> list[dict]:
    new_events = make_edge_case_events(rng.randrange(1000), threads, first_id=10**10)
    for row in rng.sample(new_events, len(new_events) // 2):
        row["thread_id"] = f"new-{row['thread_id']}"
    conflicting_events = [
        row | {"status": BLOCKED} for row in rng.sample(new_events, 20)
    ]
    feed_events = [*new_events, *conflicting_events, *rng.sample(log, 20)]
    rng.shuffle(feed_events)
    lines = [
        make_feed_line(line_id, row, datetime(2025, 4, rng.choice([1, 2, 3])))
        for line_id, row in enumerate(feed_events)
    ]
    corruptions = [
        {"event_id": None},
        {"raw_json": None},
        {"raw_json": "[]"},
        {"raw_json": '{"thread_id":"cut'},
        {"raw_json": '{"createdAt":"2025-02-30T00:00:00Z"}'},
        {"raw_json": '{"provider_id":7,"extra":{"user_id":"nested"}}'},
    ]
    return [
        line | rng.choice(corruptions) if rng.random() < 0.08 else line
        for line in lines
    ]


def _make_edge_case_exports(
    rng: random.Random, make_object, **field_choices: list
) -> list[dict]:
    def make_random_record() -> dict | None:
        record = make_object(
            **{key: rng.choice(values) for key, values in field_choices.items()}
        )
        if rng.random() < 0.06:
            record[rng.choice(list(record))] = rng.choice(
                [None, "", "n/a", "2.5", "inf"]
            )
        if rng.random() < 0.03:
            del record[rng.choice(list(record))]
        return None if rng.random() < 0.02 else record

    payloads = [
        [make_random_record() for _ in range(rng.randrange(6))] for _ in range(60)
    ]
    payloads += [None, "", "Error: timed out", json.dumps([make_object()])[:-1], "{}"]
    return [
        make_export(export_id, payload, rng.choice([10, 11, 12]))
        for export_id, payload in enumerate(payloads)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1, threads: int = 1200) -> str:
    rng = random.Random(seed)
    log = make_edge_case_events(seed, threads)
    account_ids = ["acme", "", None, "ownco_demo", "My_OwnCo"]
    return write_tables(
        output_dir,
        attempt_events=log,
        event_feed=_make_edge_case_feed(rng, log, threads // 6),
        rate_exports=_make_edge_case_exports(
            rng,
            rate_object,
            account_id=account_ids,
            attempt_date=["2024-09-30", "2024-10-01", "someday", None],
            ATTEMPTS=["0", "5", "10001"],
            SUCCESS=["50.0", "33.33", "1e1"],
        ),
        session_exports=_make_edge_case_exports(
            rng,
            session_object,
            account_id=account_ids,
            active_sessions=["0", "2"],
            avg_hours=["0.25", "0.35", "0.45", "1.2345E+02"],
        ),
        segment_rules=RULES,
    )
