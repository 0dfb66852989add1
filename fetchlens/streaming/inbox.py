"""Stream Parquet files from a landing directory, and replay a table as such a stream."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fetchlens.functions.times import epoch_micros
from fetchlens.session import get_target_parallelism, using_shuffle_partitions
from fetchlens.sources.files import PARQUET_CODEC, FileSystem
from fetchlens.sources.scratch import create_temp_dir

MIN_REPLAY_BATCHES = 3
# Keeps the replay batch size, and therefore the job's state, proportional to the cluster size.
ROWS_PER_PARTITION = 2_000_000
ROWS_PER_FILE = 250_000


def read_file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class TableReplayer:
    """Replays a table as a stream in ``arrival_col`` order, to backfill a new job."""

    def __init__(self, rows: DataFrame, arrival_col: str):
        spark = self._spark = rows.sparkSession
        temp_dir = create_temp_dir(spark, "replay")
        self._files = FileSystem(spark, temp_dir)
        self._waiting = f"{temp_dir}/waiting"
        self._inbox = f"{temp_dir}/inbox"

        row_count = rows.count()
        # Stateful partitions are never coalesced, and each one writes files in every micro-batch.
        self._partitions = get_target_parallelism(spark)
        num_batches = max(
            MIN_REPLAY_BATCHES,
            math.ceil(row_count / (ROWS_PER_PARTITION * self._partitions)),
        )
        batched_df = rows.withColumn(
            "delivery", _replay_batch_name(rows, arrival_col, num_batches)
        )
        writer = batched_df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.partitionBy("delivery").parquet(self._waiting, compression=PARQUET_CODEC)

        self._files.make_folder(self._inbox)
        self.stream = read_file_stream(spark, self._inbox, rows.schema)

    def run(self, writer: DataStreamWriter) -> None:
        """Run each staged batch through ``writer`` as a separate micro-batch."""
        with using_shuffle_partitions(self._spark, self._partitions):
            for batch_dir in self._files.names_in(self._waiting):
                self._files.move(
                    f"{self._waiting}/{batch_dir}", f"{self._inbox}/{batch_dir}"
                )
                run_available_now(writer)


def _replay_batch_name(rows: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Assign rows to roughly equal-sized batches whose names sort in arrival order.

    Rows with the same timestamp share a batch. There are still at least
    :data:`MIN_REPLAY_BATCHES` batches, provided there are that many distinct timestamps.
    """
    arrival_micros = epoch_micros(arrival_col)
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles, max_micros = rows.agg(
        percentile_approx(arrival_micros, fractions), F.max(arrival_micros)
    ).first()
    boundaries = set(quantiles or []) - {max_micros}
    if len(boundaries) < MIN_REPLAY_BATCHES - 1:
        timestamps = (
            rows.select(arrival_micros.alias("clock"))
            .dropna()
            .distinct()
            .orderBy("clock")
        )
        boundaries |= {row.clock for row in timestamps.take(MIN_REPLAY_BATCHES - 1)} - {
            max_micros
        }
    cases = [
        when(arrival_micros <= bound, f"{i:05d}")
        for i, bound in enumerate(sorted(boundaries))
    ]
    return coalesce(*cases, lit(f"{len(boundaries):05d}"))
