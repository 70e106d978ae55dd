"""Helper for starting checkpointed ``foreachBatch`` streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_job(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each batch and its ID to ``process_batch``, resuming from the checkpoint in ``folder``.

    The job runs every ``trigger_interval``, such as ``"5 minutes"``. If unset, it processes the
    available data and stops. A restart may replay the last batch, so ``process_batch`` must be
    idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
