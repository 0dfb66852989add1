"""Test that every query with an exact result returns the same rows as its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from fetchlens.operators.slicing import HOT_KEY_ROWS_SETTING
from fetchlens.plans.catalog import get_named_queries
from fetchlens.plans.sql import has_sql, load_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
DATA_FIXTURES = ["small_data", "awkward_data", "empty_data"]


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected cases concurrently, since a query on tiny tables uses only one core."""
    session = spark.newSession()
    # This time zone has a half-hour UTC offset and a DST transition within the event log's range.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set(HOT_KEY_ROWS_SETTING, "7")

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
            for name, data in ((case["name"], case["data"]) for case in cases)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(load_sql(name), request.getfixturevalue(data))
    assert_same_rows(results[name, data].result(), expected)
    assert expected.num_rows or data != "awkward_data"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    results, name, data
):
    assert (results[name, data].result().num_rows == 0) == (data == "empty_data")
