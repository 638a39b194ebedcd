"""Streaming service that consumes raw messages and publishes one JSON document per closed window."""

import hashlib
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from slicemeter.config import ProcessorGroup, ProcessorConfig
from slicemeter.functions.grid import NEVER, seconds, window_bounds
from slicemeter.functions.hints import repartition_for_reuse
from slicemeter.functions.times import seconds_to_timestamp
from slicemeter.operators.decode import (
    ACCEPTED,
    REJECT_REASONS,
    select_accepted,
    classify_elements,
    select_rejected,
)
from slicemeter.operators.fill import expand_runs, may_exceed_chunk
from slicemeter.operators.windows import assign_windows, closed_until, nest_windows
from slicemeter.plans.publish import (
    Materializer,
    closed_windows,
    publish_windows,
    with_filled_windows,
)
from slicemeter.policy.verdicts import blocked_windows
from slicemeter.schemas import LANDED_RECORDS, SERIES
from slicemeter.session import cached, staged
from slicemeter.sources import folders
from slicemeter.sources.store import write_once
from slicemeter.sources.topics import DocumentSink
from slicemeter.streaming.buckets import bucket_count
from slicemeter.streaming.clock import (
    is_late,
    is_deadline_out_of_range,
    with_arrival_watermark,
)
from slicemeter.streaming.fill import get_initial_fill_state, with_empty_window_runs
from slicemeter.streaming.journal import Journal
from slicemeter.streaming.runner import StreamBranch, StreamRunner
from slicemeter.streaming.wall_clock import WallClock
from slicemeter.streaming.windows import aggregate_with_arrival_watermark

logger = logging.getLogger(__name__)

# Prefix of the delivery ID under which ``catch_up`` publishes.
BACKLOG = "backlog"

_POLL_SECONDS = 0.01


class WindowService:
    """Decodes, validates, windows, gap-fills, applies a policy to and publishes a message stream.

    Several processors can share the stream and the sink, provided they have the same policy. The
    checkpoint is stored under ``folder``. When restarted with the same folder, the service resumes
    where it stopped, including open windows.

    The ``journal`` is stored in the same folder and always logs rejects, late records and blocked
    windows. With ``full_journal``, it also logs every window summary and policy decision. Records
    with out-of-range window deadlines are diverted to it to prevent unbounded state growth.
    """

    def __init__(
        self,
        configs: Sequence[ProcessorConfig],
        sink: DocumentSink,
        folder: str,
        *,
        full_journal: bool = False,
    ) -> None:
        self._fleet = ProcessorGroup(configs)
        self._policy = configs[0].policy
        if any(config.policy != self._policy for config in configs):
            raise ValueError(
                "processors that publish to one sink must have the same policy"
            )
        self._sink = sink
        self._folder = folder
        self._checkpoint = f"{folder}/checkpoints/windows"
        self._full_journal = full_journal
        self.journal = Journal(folder)

    def start(
        self,
        messages: DataFrame,
        *,
        interval: float | None = None,
        disorder: int = 0,
        wall_clock: bool = False,
    ) -> "RunningService":
        """Start processing a stream. Without an ``interval``, the service drains it and stops.

        With ``wall_clock``, a window closes once every topic partition has been read past its
        deadline, even if the stream is idle. Otherwise, the latest message drives the watermark;
        see ``with_arrival_watermark`` for ``disorder``. A single query reads and parses each
        message once to produce the windows, rejects and late records.
        """
        if wall_clock and interval is None:
            raise ValueError("a service that follows the wall clock needs an interval")
        self._check_state_fits(messages.sparkSession)

        decoded = classify_elements(messages)
        elements = repartition_for_reuse(
            decoded, "elements", xxhash64("message_id", "arrived_at")
        )
        clock = WallClock(messages.sparkSession, f"{self._folder}/ticks")
        watermark_time = seconds_to_timestamp(0) if wall_clock else col("arrived_at")
        elements_with_ticks = elements.withColumn("clock", watermark_time).unionByName(
            clock.ticks("clock"), allowMissingColumns=True
        )
        records = select_accepted(
            with_arrival_watermark(elements_with_ticks, disorder, "clock")
        )
        branches = [
            self._journal_part(elements),
            (self._closing(records.filter(~self._never_due())), self._publish_batch),
        ]
        runner = StreamRunner(self._checkpoint, interval)
        if not wall_clock:
            return RunningService(runner.for_each_part(*branches))

        arrivals = elements.filter(col("element_index") == 0)
        progress_branch = (
            arrivals.select("topic_partition", "arrived_at"),
            clock.follow,
        )
        query = runner.for_each_part(*branches, progress_branch)
        clock.drive(query)
        return RunningService(query, clock, disorder)

    def drain(self, messages: DataFrame) -> None:
        """Process all available new messages, then stop. Open windows stay open."""
        self.start(messages).wait()

    def switch_time(self, spark: SparkSession, proposed_time: int) -> int:
        """Return the batch-to-stream cutover in epoch seconds, persisting the first value proposed."""
        return int(
            folders.get_or_create_marker(
                spark, f"{self._folder}/handover/time", proposed_time
            )
        )

    def catch_up(self, history: DataFrame, cutover: int) -> None:
        """Backfill the windows of ``history`` that are closed at ``cutover``, before the first start.

        All historical records are included, regardless of lateness. Records in open windows and
        the gap-fill state are handed over to the stream, which must supply the messages that
        arrived from ``cutover`` onward. Once the backfill completes, further calls are no-ops.
        """
        processors = self._fleet
        spark = history.sparkSession
        handover_path = f"{self._folder}/handover"
        self._check_state_fits(spark)
        if folders.exists(spark, f"{handover_path}/records"):
            return
        delivery_id = f"{BACKLOG}-{folders.get_or_create_id(spark, handover_path)}"
        with staged(classify_elements(history)) as elements:
            self.journal.log_rejects(select_rejected(elements), delivery_id)
            self.journal.park(
                select_accepted(elements).filter(self._never_due()), delivery_id
            )
            records = select_accepted(elements).filter(~self._never_due())
            with staged(
                closed_windows(records, processors, cutover, count_late=True)
            ) as windows:
                self._publish(
                    with_filled_windows(windows, processors, cutover),
                    delivery_id,
                    staged,
                )
                if processors.fills:
                    fill_state = get_initial_fill_state(
                        windows, processors, seconds(cutover - processors.lateness)
                    )
                    write_once(fill_state, f"{handover_path}/series")
            # With arrived_at set to the cutover, these are late for exactly the windows published above.
            lookback = max(
                config.size + config.lateness for config in processors.configs
            )
            carryover = records.filter(col("ts") > cutover - lookback)
            write_once(
                carryover.withColumn("arrived_at", seconds_to_timestamp(cutover)),
                f"{handover_path}/records",
            )

    def _check_state_fits(self, spark: SparkSession) -> None:
        """Spark would resume under other window settings, and mix two grids without a word."""
        window_settings = [
            (c.size, c.slide, c.start_time, c.lateness, c.fills)
            for c in self._fleet.configs
        ]
        digest = hashlib.sha256(repr(window_settings).encode()).hexdigest()
        if (
            folders.get_or_create_marker(spark, f"{self._folder}/_settings", digest)
            != digest
        ):
            raise ValueError(
                f"the state in {self._folder} was made with other window settings"
            )

    def _never_due(self) -> Column:
        return is_deadline_out_of_range(
            min(config.lateness for config in self._fleet.configs)
        )

    def _journal_part(self, elements: DataFrame) -> StreamBranch:
        """Build the branch that logs rejected, late and out-of-range elements in a single pass."""

        def log_rejects(batch_df: DataFrame, delivery_id: str) -> None:
            self.journal.log_rejects(select_rejected(batch_df), delivery_id)

        def log_late(batch_df: DataFrame, delivery_id: str) -> None:
            self.journal.log_late(self._missed(select_accepted(batch_df)), delivery_id)

        def log_out_of_range(batch_df: DataFrame, delivery_id: str) -> None:
            self.journal.park(select_accepted(batch_df), delivery_id)

        outcome = col("outcome")
        is_late_record = reduce(
            or_, (is_late(c.grid, c.lateness) for c in self._fleet.configs)
        )
        is_out_of_range = (outcome == ACCEPTED) & self._never_due()
        routes = [
            (outcome.isin(*REJECT_REASONS), log_rejects),
            ((outcome == ACCEPTED) & is_late_record, log_late),
            (is_out_of_range, log_out_of_range),
        ]
        # Only out-of-range records are stored with their metrics, so avoid caching them for the rest.
        return (
            elements.withColumn("metrics", when(is_out_of_range, col("metrics"))),
            routes,
        )

    def _missed(self, records: DataFrame) -> DataFrame:
        """Return one row per record and window that had already closed when the record arrived."""
        processors = self._fleet
        cutoff = closed_until(processors.lateness)
        late_records = assign_windows(
            processors.fan_out(records), processors.grid, until=cutoff
        )
        return late_records.select(*SERIES, *window_bounds(processors.grid.size))

    def _closing(self, records: DataFrame) -> DataFrame:
        processors = self._fleet
        spark = records.sparkSession
        handover_path = f"{self._folder}/handover"
        if folders.exists(spark, f"{handover_path}/records"):
            carryover = spark.readStream.schema(LANDED_RECORDS).parquet(
                f"{handover_path}/records"
            )
            records = records.unionByName(carryover, allowMissingColumns=True)
        window_stats = aggregate_with_arrival_watermark(
            processors.fan_out(records),
            processors.grid,
            processors.lateness,
            ProcessorGroup.KEYS,
        )
        if not processors.fills:
            return window_stats
        has_fill_state = folders.exists(spark, f"{handover_path}/series")
        fill_state = (
            spark.read.parquet(f"{handover_path}/series") if has_fill_state else None
        )
        return with_empty_window_runs(
            window_stats, processors, bucket_count(spark, self._checkpoint), fill_state
        )

    def _publish_batch(self, window_stats: DataFrame, delivery_id: str) -> None:
        processors = self._fleet
        if processors.fills:
            runs = nest_windows(
                window_stats, processors.grid.size, [*ProcessorGroup.KEYS, "run_end"]
            )
            rebalance = any(
                c.fills and may_exceed_chunk(c.grid, NEVER, c.ttl)
                for c in processors.configs
            )
            windows = expand_runs(
                runs,
                processors.grid,
                processors.strategy,
                ProcessorGroup.KEYS,
                rebalance=rebalance,
            )
        else:
            windows = nest_windows(
                window_stats, processors.grid.size, ProcessorGroup.KEYS
            )
        self._publish(windows, delivery_id, cached)

    def _publish(
        self, windows: DataFrame, delivery_id: str, materialize: Materializer
    ) -> None:
        def log_verdicts(evaluated_windows: DataFrame) -> None:
            self.journal.log_blocked(blocked_windows(evaluated_windows), delivery_id)
            if self._full_journal:
                self.journal.log_decisions(evaluated_windows, delivery_id)

        def publish_documents(documents: DataFrame) -> None:
            self._sink.publish(documents, delivery_id)

        def log_windows(finalized_windows: DataFrame) -> None:
            if self._full_journal:
                self.journal.log_summaries(finalized_windows, delivery_id)

        publish_windows(
            windows,
            self._policy,
            publish_documents,
            log_verdicts,
            materialize,
            log_windows,
        )
        logger.info("published delivery %s", delivery_id)


@dataclass(frozen=True)
class RunningService:
    """Handle to a service's query and its optional wall clock, which it lags by ``disorder`` seconds."""

    query: StreamingQuery
    clock: WallClock | None = None
    disorder: int = 0

    @property
    def is_active(self) -> bool:
        """Whether the service is still running."""
        return self.query.isActive

    def wait(self) -> None:
        """Block until the service terminates, and raise its error if it failed."""
        try:
            self.query.awaitTermination()
        finally:
            self._stop()

    def shut_down(self) -> None:
        """Publish every window that is due by now, then stop. Open windows stay checkpointed."""
        try:
            if self.clock is None:
                self.query.processAllAvailable()
            else:
                self._await_watermark(time.time() - self.disorder)
        finally:
            self._stop()

    def _await_watermark(self, target_seconds: float) -> None:
        """Block until a batch has applied the target watermark, since the tick stream never drains."""
        self.clock.hurry()
        while not self.query.awaitTermination(_POLL_SECONDS):
            progress = self.query.lastProgress
            watermark = progress and progress["eventTime"].get("watermark")
            if watermark and datetime.fromisoformat(watermark).timestamp() >= int(
                target_seconds
            ):
                return

    def _stop(self) -> None:
        self.query.stop()
        if self.clock is not None:
            self.clock.join()
