"""Read and write bucketed directories, which can be joined on the bucket column without a shuffle.

Spark supports bucketing only for catalog tables, so a directory is registered as an external table
in the current database just long enough to write or open it.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fetchlens.sources.files import PARQUET_CODEC, FileSystem


def write_bucketed(
    df: DataFrame, path: str, bucket_column: str, num_buckets: int
) -> None:
    spark = df.sparkSession
    writer = df.repartition(num_buckets, bucket_column).write.bucketBy(
        num_buckets, bucket_column
    )
    qualified_path = FileSystem(spark, path).qualified(path)
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualified_path, compression=PARQUET_CODEC
        )


def read_bucketed(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    bucket_column: str,
    num_buckets: int,
) -> DataFrame:
    """Read sibling directories in a single scan, so the query plan does not grow with their number."""
    parent_dir = FileSystem(spark, paths[0]).qualified(posixpath.dirname(paths[0]))
    glob_pattern = "{" + ",".join(map(posixpath.basename, paths)) + "}"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION :folders",
            {"folders": f"{parent_dir}/{glob_pattern}"},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"fetchlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
