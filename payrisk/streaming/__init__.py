"""Structured Streaming jobs.

Each job reads an input table as a streaming file source and writes its results and checkpoint to
``output_dir``. By default it processes the available files and returns the stored result; a rerun resumes
from the checkpoint. With ``follow``, a trigger interval such as ``"1 minute"``, it keeps running.

No job uses a watermark, so late rows are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from payrisk.sources.scratch import scratch_scope


def run_stream(
    writer: DataStreamWriter, output_dir: str, name: str, follow: str | None = None
) -> None:
    """Start the query from its checkpoint in ``output_dir`` and wait for it to terminate."""
    configured_writer = (
        writer.trigger(processingTime=follow)
        if follow
        else writer.trigger(availableNow=True)
    )
    query = configured_writer.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    writer: DataStreamWriter,
    process_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    name: str,
    follow: str | None = None,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on every micro-batch. A restart may replay the last batch."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    run_stream(writer.foreachBatch(process_in_scratch_scope), output_dir, name, follow)
