"""Apply the micro-batches of a stream to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fetchlens.sources.store import Store

_PROGRESS_KEY = "stream_progress"
# Keeps a reader's snapshot valid while one more batch is committed.
RETAINED_COMMITS = 2


def build_store_writer(
    stream_df: DataFrame, root: str, update_fn: Callable[[Store, DataFrame], object]
) -> DataStreamWriter:
    """Call ``update_fn`` for each micro-batch, and commit its changes along with the batch id.

    Spark retries the last batch after a failure, so batches that are already committed are
    skipped. Batch ids are tracked per query id, since a new checkpoint restarts them at 0.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store = Store(spark, root)
        progress = store.notes.setdefault(_PROGRESS_KEY, {})
        if batch_id > progress.get(str(query_id), -1):
            update_fn(store, batch_df)
            progress[str(query_id)] = batch_id
            store.commit()
            store.expire(RETAINED_COMMITS)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
