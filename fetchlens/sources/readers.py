"""Read input tables with their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, xxhash64
from pyspark.sql.types import StructField, StructType, TimestampType

from fetchlens.functions.times import from_epoch_micros
from fetchlens.sources import schemas

CATALOG_PREFIX = "table:"


class MissingColumnsError(ValueError):
    """Raised when an input lacks declared columns, which Spark would otherwise read as all null."""


def read_table(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a Parquet path, or a catalog table given as ``table:NAME``, and cast it to ``schema``.

    Files are listed once, at call time, so all results derived from the returned DataFrame see a
    consistent snapshot even if the directory is still being appended to.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.read.table(source.removeprefix(CATALOG_PREFIX))
    else:
        df = spark.read.parquet(source)
    source_types = {field.name: field.dataType for field in df.schema}
    if missing_columns := [name for name in schema.names if name not in source_types]:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_columns)}"
        )

    def cast_to_declared_type(field: StructField) -> Column | str:
        if source_types[field.name] == field.dataType:
            return field.name
        if source_types[field.name] == TimestampType():
            return from_epoch_micros(unix_micros(field.name)).alias(field.name)
        return col(field.name).cast(field.dataType)

    return df.select(*map(cast_to_declared_type, schema))


def read_export_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read saved warehouse responses, one per file, as an export table.

    The id is a hash of the file name and modification time, so a re-saved response is a new export.
    """
    file_name = col("_metadata.file_name")
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(directory, wholetext=True).select(
        xxhash64(file_name, modified_at).alias("export_id"),
        from_epoch_micros(unix_micros(modified_at)).alias("exported_at"),
        col("value").alias("raw_json"),
    )


def get_events_path(data_dir: str) -> str:
    return f"{data_dir}/attempt_events.parquet"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, get_events_path(data_dir), schemas.EVENT_LOG)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/event_feed.parquet", schemas.EVENT_FEED)


def read_rate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/rate_exports.parquet", schemas.EXPORTS)


def read_session_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/session_exports.parquet", schemas.EXPORTS)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/segment_rules.parquet", schemas.SEGMENT_RULES)
