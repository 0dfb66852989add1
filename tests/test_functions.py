import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit, struct

from fetchlens.functions import json_text, numbers, times
from fetchlens.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from tests.samples import make_df


@pytest.fixture
def evaluate(spark):
    def run(column_fn, values, data_type=STRING) -> list:
        df = make_df(
            spark, [{"value": value} for value in values], build_schema(value=data_type)
        )
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return run


def test_binary_rounding_matches_python_round(evaluate):
    rng = random.Random(0)
    values = [hundredths / 100 for hundredths in range(-2000, 20000, 5)]
    values += [rng.random() * 10**power for power in range(-3, 19) for _ in range(100)]
    values += [2.0**49 - 0.25, 2.0**49 + 0.25, 1.7e308, 5e-324]
    assert evaluate(numbers.round_binary_to_tenth, values, DOUBLE) == [
        round(v, 1) for v in values
    ]


@pytest.mark.parametrize(
    ("attempts", "count", "pct", "rebuilt"),
    [
        (3, 1, 33.33, 1),
        (160, 23, 14.37, 23),
        (10_000, 1, 0.01, 1),
        (10_001, 5001, 50.0, 5000),
        (30_000, 1, 0.0, 0),
        (0, 1, None, None),
    ],
)
def test_percentage_round_trip_is_lossless_up_to_10k_attempts(
    evaluate, attempts, count, pct, rebuilt
):
    def round_trip(count_col):
        pct_col = numbers.percentage(count_col, lit(attempts))
        return struct(pct_col, numbers.count_from_percentage(pct_col, lit(attempts)))

    assert evaluate(round_trip, [count], LONG) == [(pct, rebuilt)]


def test_elapsed_truncates_toward_zero_and_ignores_dst(evaluate, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    start = datetime(2025, 3, 9, 1, 30)
    end_times = [
        start + timedelta(seconds=s) for s in (59.999999, 60, -59.9, -60, 3600, 7200)
    ]

    def elapsed_minutes(end):
        return times.elapsed(times.timestamp_literal(start), end, times.MINUTE)

    assert evaluate(elapsed_minutes, end_times, TIMESTAMP_NTZ) == [0, 1, 0, -1, 60, 120]


def test_timezone_aware_datetime_is_converted_to_utc(evaluate):
    aware_time = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=5)))
    (actual,) = evaluate(lambda _: times.timestamp_literal(aware_time), [None])
    assert actual.replace(tzinfo=UTC) == aware_time


def test_weeks_start_on_monday(evaluate):
    sunday_night = datetime(2025, 1, 5, 23, 59, 59)
    monday = datetime(2025, 1, 6)
    weeks = evaluate(times.week_of, [sunday_night, monday, None], TIMESTAMP_NTZ)
    assert weeks == [date(2024, 12, 30), date(2025, 1, 6), None]


def test_parse_object_requires_single_complete_object(evaluate):
    # Synthetic lines, deliberately malformed for this test.
    malformed = [
        None,
        "",
        "null",
        "7",
        "[]",
        '[{"a":"x"}]',
        '{"a":"x"',
        '{"a":"x",}',
        "{'a':'x'}",
    ]
    malformed += [
        '{"a":"x"} more',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"},{}',
        '{"a":"x"},{}]',
        '{"a":NaN}',
    ]
    malformed += ['{"a":"x"},{"__end_of_text__":""}] junk']
    parsed = evaluate(
        lambda text: json_text.parse_object(text, build_schema(a=STRING)), malformed
    )
    assert parsed == [None] * len(malformed)


def test_parse_object_reads_values_as_strings(evaluate):
    cases = {
        ' {"a" : " x\\n\\u00e9\\ud83d\\ude00"}\n': " x\né\U0001f600",
        '{"a":7}': "7",
        '{"a": 1.50 ,"b":1}': "1.50",
        '{"a":-1e3}': "-1e3",
        json.dumps({"a": '"b":1.50,'}): '"b":1.50,',
        '{"a":""}': "",
        '{"A":"other case","b":{"a":"nested"}}': None,
    }
    parsed = evaluate(
        lambda text: json_text.parse_object(text, build_schema(a=STRING)), cases
    )
    assert [row.a for row in parsed] == list(cases.values())


def test_parse_object_array_maps_non_object_elements_to_null(evaluate):
    cases = {
        '[\n {"a": null},\n {}\n]': [{"a": None}, {}],
        '[1,{"a":"x"},null,[],"{\\"a\\":\\"x\\"}"]': [
            None,
            {"a": "x"},
            None,
            None,
            None,
        ],
        "[]": [],
        **dict.fromkeys(
            [None, "", '{"a":"x"}', '[{"a":"x"}', "[] more", "[],[]", "[],[]]"]
        ),
    }
    assert evaluate(json_text.parse_object_array, cases) == list(cases.values())


def test_parse_integer(evaluate):
    cases = {
        "12": 12,
        "-3": -3,
        " +4 ": 4,
        **dict.fromkeys(["2.5", "2.0", "1e2", "", "9" * 20]),
    }
    assert evaluate(json_text.parse_integer, cases) == list(cases.values())


def test_parse_finite_number(evaluate):
    cases = {"1.5E+02": 150.0, ".5": 0.5, "7.": 7.0}
    cases |= dict.fromkeys(["NaN", "Infinity", "1e999", "1f", "0x1p3", "n/a", "", None])
    assert evaluate(json_text.parse_finite_number, cases) == list(cases.values())


def test_parse_utc_time(evaluate):
    cases = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2025-04-01T08:30:00.12Z": datetime(2025, 4, 1, 8, 30, 0, 120_000),
        "2025-02-29T00:00:00Z": None,
        "2025-04-01T24:00:00Z": None,
        "2025-04-01T23:59:60Z": None,
        "2025-04-01T08:30:00.1234567Z": None,
        "2025-04-01T08:30:00": None,
        "2025-04-01 08:30:00Z": None,
        "2025-04-01T08:30:00Z\n": None,
    }
    assert evaluate(json_text.parse_utc_time, cases) == list(cases.values())
