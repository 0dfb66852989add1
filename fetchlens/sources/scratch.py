"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fetchlens.sources.files import PARQUET_CODEC, FileSystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session can do without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fetchlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/fetchlens/{label}-{uuid.uuid4().hex}"
    )


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a directory at a :func:`new_scratch_path` that is deleted when the application exits."""
    path = new_scratch_path(spark, label)
    fs = FileSystem(spark, path)
    fs.make_folder(path)
    fs.hadoop.deleteOnExit(fs.path(path))
    return path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a :func:`new_scratch_path` and delete it when the block exits."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        FileSystem(spark, path).remove(path)


def _write_and_read_back(
    rows: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and store them as Parquet until the application exits.

    This truncates the lineage like ``checkpoint()``, and also gives downstream joins accurate size
    statistics and allows column pruning in later scans.
    """
    return _write_and_read_back(
        rows, f"{create_temp_dir(rows.sparkSession, 'rows')}/table"
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up after the block so streams do not accumulate files."""
    path = new_scratch_path(rows.sparkSession, "rows")
    fs = FileSystem(rows.sparkSession, path)
    try:
        yield _write_and_read_back(rows, path, PARQUET_CODEC)
    finally:
        fs.remove(path)


class IterativeMaterializer:
    """Materializes successive versions of an intermediate table in a loop, keeping only the latest."""

    def __init__(self, spark: SparkSession):
        self._folder = create_temp_dir(spark, "versions")
        self._files = FileSystem(spark, self._folder)
        self._version = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """:func:`materialize` the next version, then delete the previous one."""
        self._version += 1
        materialized_df = _write_and_read_back(rows, f"{self._folder}/{self._version}")
        self._files.remove(f"{self._folder}/{self._version - 1}")
        return materialized_df
