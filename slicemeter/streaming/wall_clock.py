"""A streaming clock that tracks wall-clock time but never advances past an unread message."""

import logging
import threading
import time
import uuid
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from slicemeter.sources import folders

logger = logging.getLogger(__name__)

_TICK_INTERVAL_SECONDS = 1.0

# Each tick is read by the next micro-batch; its file is deleted after this many newer ticks.
_MAX_RETAINED_TICKS = 8


class WallClock:
    """Emits ticks that mark the time up to which a query has consumed its source.

    While messages are arriving, ticks track the slowest topic partition, so a backlog can span any
    number of micro-batches, however unevenly they consume the partitions. For an idle source, the
    clock records the current time, waits until all available data is processed, then emits it.
    """

    def __init__(self, spark: SparkSession, tick_dir: str) -> None:
        self._spark, self._folder = spark, tick_dir
        self._written: deque[str] = deque()
        self._writing = threading.Lock()
        self._wake = threading.Event()
        self._thread: threading.Thread | None = None

    def ticks(self, column_name: str) -> DataFrame:
        """Return the tick stream as a single TIMESTAMP column."""
        folders.create(self._spark, self._folder)
        lines = self._spark.readStream.text(self._folder)
        return lines.select(
            timestamp_micros(col("value").cast("bigint")).alias(column_name)
        )

    def follow(self, arrivals: DataFrame, _delivery_id: str) -> None:
        """Emit a tick from a batch's arrival times. Partitions with no messages have no backlog."""
        latest = F.max(unix_micros("arrived_at")).alias("latest")
        (micros,) = (
            arrivals.groupBy("topic_partition").agg(latest).agg(F.min("latest")).first()
        )
        if micros is not None:
            self._tick(micros)

    def drive(self, query: StreamingQuery) -> None:
        """Start a background thread that emits ticks whenever the query is idle, until it stops."""
        self._thread = threading.Thread(target=self._run, args=[query], daemon=True)
        self._thread.start()

    def hurry(self) -> None:
        """Wake the background thread to skip the wait before the next tick."""
        self._wake.set()

    def join(self) -> None:
        """Wait for the background thread to exit after the query has stopped."""
        self.hurry()
        self._thread.join()

    def _run(self, query: StreamingQuery) -> None:
        while query.isActive:
            micros = time.time_ns() // 1000
            try:
                query.processAllAvailable()
                # The call also returns when the query is stopped, possibly with a backlog left.
                if query.isActive:
                    self._tick(micros)
            except Exception:
                # A failed query reports its own error. Otherwise, the next tick catches up.
                if query.isActive:
                    logger.exception("the wall clock missed a tick")
            self._wake.wait(_TICK_INTERVAL_SECONDS)
            self._wake.clear()

    def _tick(self, micros: int) -> None:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._writing:
            folders.write_text(self._spark, path, str(micros))
            self._written.append(path)
            if len(self._written) > _MAX_RETAINED_TICKS:
                folders.delete(self._spark, self._written.popleft())
