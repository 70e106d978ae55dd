"""Fault injection that simulates executor loss, forcing Spark to recompute parts of a job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, seconds: float = 0.02
) -> Iterator[set[int]]:
    """Unregister every third map output once per new shuffle. Yields the affected shuffle ids.

    ``seconds`` is the polling interval for new shuffles, so output may be lost before, while or
    after the next stage reads it.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def inject_faults() -> None:
        while not stop_event.wait(seconds):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                # Spark may clean up a shuffle at any time.
                with suppress(Py4JJavaError):
                    for map_index in range(
                        0, tracker.getNumAvailableOutputs(shuffle_id), 3
                    ):
                        tracker.unregisterMapOutput(
                            shuffle_id, map_index, shuffle_server_id
                        )
                        affected_ids.add(shuffle_id)

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = threading.Event()
    thread = threading.Thread(target=inject_faults)
    thread.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        thread.join()
