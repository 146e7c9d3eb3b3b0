"""Write streams to tables with exactly-once semantics, tracking commits by batch id."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillwater.sources.batch_tables import BatchFolders
from tillwater.sources.tables import create_empty_df


def create_table_sink(
    stream_df: DataFrame, table: BatchFolders, commit: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Create an idempotent ``foreachBatch`` sink that calls ``commit(batch_id, batch_df)``.

    ``commit`` must commit the batch to ``table`` as its last step. After a restart, Spark replays
    the unfinished batch with the same id and rows. If the table already has that batch, only the
    stream's own state is updated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            # A stream's private session may run without adaptive query execution, and so without
            # skew handling. The union moves the rows into the session that owns the table.
            commit(
                batch_id, create_empty_df(table.spark, batch_df.schema).union(batch_df)
            )

    return stream_df.writeStream.foreachBatch(process_batch)


def run_until_caught_up(output_dir: str, **writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until they have processed all available data.

    Checkpoints are stored in the output directory, because batch ids are only valid for the
    tables those batches were committed to.
    """
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_dir = f"{output_dir}/progress/{name}"
            queries.append(
                writer.trigger(availableNow=True).start(
                    checkpointLocation=checkpoint_dir
                )
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
