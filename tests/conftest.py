import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fetchlens.session import build_session
from fetchlens.sources.store import Store
from tests import samples

# Disable the optimizing JIT compiler; test inputs are too small to benefit from it.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test, and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """All input tables, filled with edge cases: nulls, ties, duplicates and unusual text."""
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[..., None]:
    """Simulate a one-time crash just before, or just after, the n-th commit from now."""
    original_commit = Store.commit

    def inject_failure(number: int = 1, after: bool = False) -> None:
        call_count = 0

        def failing_commit(store: Store) -> None:
            nonlocal call_count
            call_count += 1
            if call_count != number or after:
                original_commit(store)
            if call_count == number:
                raise InterruptedError("stopped for the test")

        monkeypatch.setattr(Store, "commit", failing_commit)

    return inject_failure
