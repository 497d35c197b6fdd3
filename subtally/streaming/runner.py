"""Read tables as streams and commit each micro-batch to the books exactly once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from subtally.schema import SchemaError, Table
from subtally.session import set_if_unset, temporary_staging
from subtally.sources.books import Books, TableChange
from subtally.sources.parquet import verify_schema

# Per-customer and per-event state outgrows the heap, so default to the on-disk RocksDB state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a streaming job.

    Without an ``interval``, such as "1 minute", the job processes all available data and stops.
    ``files_per_batch`` limits the batch size; remaining files go to later batches. Every batch
    scans the tables it updates, so a large backlog is cheapest to process without a limit.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def read_stream(books: Books, table: Table, pace: Pace) -> DataFrame:
    """Read a table's Parquet file or folder as a stream with its declared schema."""
    if table.name in books.tables:
        raise SchemaError(
            f"Table {table.name} is kept by jobs, whose rows a stream would miss. "
            "Follow the folder that its files land in."
        )
    verify_schema(books.spark, table, books.plain_path(table))
    reader = books.spark.readStream.schema(table.ddl).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{books.root}/{{{table.name}}}.parquet")


def run_stream(
    stream_df: DataFrame,
    target: Books,
    result_table: Table,
    build_changes: Callable[[DataFrame, Books], Iterable[TableChange]],
    pace: Pace,
    output_mode: str = "update",
) -> DataFrame:
    """Commit ``build_changes(batch_df, books)`` for each micro-batch, then read ``result_table``.

    The batch ID is stored in the same commit to make writes idempotent. If the job fails between
    that commit and Spark's checkpoint commit, Spark replays the batch and the write is skipped.
    """
    spark = target.spark
    progress_key = f"stream:{result_table.name}"
    for setting, value in _STATE_SETTINGS.items():
        set_if_unset(spark, setting, value)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        books = Books.open(spark, target.root)
        last_batch_id = books.progress.get(progress_key, -1)
        if batch_id > last_batch_id:
            with temporary_staging(spark):
                books.commit(
                    *build_changes(batch_df, books), **{progress_key: batch_id}
                )
        elif batch_id == last_batch_id:
            # A replayed batch must still be executed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{result_table.name} holds batch {last_batch_id}, but its checkpoint is at batch {batch_id}."
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.root}/_streams/{result_table.name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Books.open(spark, target.root).read_or_empty(result_table)
