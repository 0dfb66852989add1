import os
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, sha2

from fetchlens.sources import scratch
from fetchlens.sources import store as store_module
from fetchlens.sources.keyed_table import KeyedTable
from fetchlens.sources.readers import MissingColumnsError, read_export_files, read_table
from fetchlens.sources.schemas import (
    DATE,
    EXPORTS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from fetchlens.sources.store import TimePartitioning, Store, Table, publish_table
from tests.samples import make_df

NUMBERS_TABLE = Table("numbers", build_schema(id=LONG))
DATE_PARTITIONED_TABLE = Table(
    "dated", build_schema(id=LONG, on=DATE), period=TimePartitioning("on", "day")
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_read_table_conforms_input_to_declared_schema(spark, setting, root):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    spark.sql(
        "SELECT timestamp_seconds(60) AS at, 7 AS id, 'x' AS extra"
    ).write.parquet(root)
    schema = build_schema(id=STRING, at=TIMESTAMP_NTZ)
    assert read_table(spark, root, schema).collect() == [
        ("7", datetime(1970, 1, 1, 0, 1))
    ]
    with pytest.raises(MissingColumnsError, match="status"):
        read_table(spark, root, build_schema(schema, status=STRING))


def test_read_table_supports_catalog_tables(spark):
    spark.range(3).createOrReplaceTempView("three_numbers")
    assert ids(read_table(spark, "table:three_numbers", NUMBERS_TABLE.schema)) == [
        0,
        1,
        2,
    ]


def test_read_export_files_loads_one_row_per_file(spark, tmp_path):
    contents = ["[]", '[\n  {"provider_name": "Ünï"}\n]']
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.json").write_text(content, encoding="utf-8")
        os.utime(tmp_path / f"{i}.json", (60, 60))
    exports_df = read_export_files(spark, str(tmp_path))
    assert exports_df.dtypes == make_df(spark, [], EXPORTS).dtypes
    rows = exports_df.collect()
    assert {row[1:] for row in rows} == {
        (datetime(1970, 1, 1, 0, 1), content) for content in contents
    }
    assert len({row.export_id for row in rows}) == 2


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/work"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_cluster_session({}))


def test_materialized_files_are_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        assert ids(df) == [0, 1, 2]
        scratch_dir = Path(urlparse(df.inputFiles()[0]).path).parent
    assert not scratch_dir.exists()


def test_changes_are_visible_only_after_commit(spark, root):
    snapshot_df = publish_table(NUMBERS_TABLE, spark.range(2), root)
    writer = Store(spark, root)
    writer.replace(NUMBERS_TABLE, spark.range(5, 7))
    assert ids(Store(spark, root).read(NUMBERS_TABLE)) == [0, 1]
    writer.commit()
    assert ids(Store(spark, root).read(NUMBERS_TABLE)) == [5, 6]
    assert ids(snapshot_df) == [0, 1]


def test_stale_writer_fails_on_commit_conflict(spark, root):
    stale_writer = Store(spark, root)
    stale_writer.replace(NUMBERS_TABLE, spark.range(1))
    concurrent_writer = Store(spark, root)
    concurrent_writer.replace(NUMBERS_TABLE, spark.range(2))
    concurrent_writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert ids(Store(spark, root).read(NUMBERS_TABLE)) == [0, 1]
    assert Store(spark, root).superseded_folders() == stale_writer.folders(
        NUMBERS_TABLE
    )


def test_stale_writer_still_fails_after_conflicting_commit_expires(spark, root):
    stale_writer = Store(spark, root)
    for size in (1, 2):
        publish_table(NUMBERS_TABLE, spark.range(size), root)
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_expiry_deletes_only_files_written_by_current_run(spark, root, monkeypatch):
    previous_run_df = publish_table(NUMBERS_TABLE, spark.range(1), root)
    monkeypatch.setattr(store_module, "_made_in_this_run", defaultdict(set))
    Path(root, "numbers", "foreign").mkdir()
    for size in (2, 3, 4):
        latest_df = publish_table(NUMBERS_TABLE, spark.range(size), root)
    assert (ids(previous_run_df), ids(latest_df)) == ([0], [0, 1, 2, 3])
    assert len(list(Path(root, "numbers").iterdir())) == 3
    assert [
        int(file.stem) for file in sorted(Path(root, "commits").glob("*.json"))
    ] == [1, 4]


def test_replace_periods_overwrites_only_specified_partitions(spark, root):
    def make_dated_df(**id_by_day):
        days = {"first": date(2025, 1, 1), "second": date(2025, 1, 2), "undated": None}
        return make_df(
            spark,
            [{"id": n, "on": days[day]} for day, n in id_by_day.items()],
            DATE_PARTITIONED_TABLE.schema,
        )

    store = Store(spark, root)
    store.replace(DATE_PARTITIONED_TABLE, make_dated_df(first=1, second=2, undated=3))
    store.replace_periods(
        DATE_PARTITIONED_TABLE,
        make_dated_df(first=10, undated=30),
        ["2025-01-02", "undated"],
    )
    assert ids(store.read(DATE_PARTITIONED_TABLE)) == [1, 30]
    assert store.superseded_folders() == []


def test_appends_are_compacted_without_data_loss(spark, root, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 3)
    store = Store(spark, root)
    for i in range(6):
        assert ids(store.append(NUMBERS_TABLE, spark.range(i, i + 1))) == [i]
    assert len(store.folders(NUMBERS_TABLE)) <= 3
    assert ids(store.read(NUMBERS_TABLE)) == list(range(6))


def test_small_updates_keep_base_files_and_large_updates_trigger_compaction(
    spark, root
):
    table = KeyedTable("keyed", build_schema(id=LONG, text=STRING), ("id",))
    store = Store(spark, root)
    hash_col = sha2(col("id").cast("string"), 256).alias("text")
    table.replace(store, spark.range(2000).select("id", hash_col))
    base_files = set(table.read(store).inputFiles())
    expected = dict(table.read(store).collect())

    def update_and_verify(text_by_id: dict) -> None:
        def to_struct(text):
            return text and {"text": text}

        rows = [
            {"id": n, "old": to_struct(expected.get(n)), "new": to_struct(t)}
            for n, t in text_by_id.items()
        ]
        schema = build_schema(
            id=LONG, old=build_schema(text=STRING), new=build_schema(text=STRING)
        )
        changes = table.update(store, make_df(spark, rows, schema))
        assert dict(changes.incoming.collect()) == {
            n: t for n, t in text_by_id.items() if t
        }
        expected.update(text_by_id)
        actual = table.read(store).collect()
        assert len(actual) == len(dict(actual))
        assert dict(actual) == {n: t for n, t in expected.items() if t}

    update_and_verify({1: "changed", 2: None, None: "null key", 5000: "added"})
    update_and_verify({1: None, 2: "back", None: "null key again"})
    assert base_files < set(table.read(store).inputFiles())
    update_and_verify({n: expected[n][::-1] for n in range(3, 2000)})
    assert base_files.isdisjoint(table.read(store).inputFiles())
