"""Continuously upserted tables that expose in-progress aggregates to low-latency dashboards."""

from collections import deque
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    greatest,
    length,
    lit,
    map_zip_with,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from slicemeter.functions.grid import WindowGrid, saturating_add, window_bounds
from slicemeter.functions.statistics import is_finite, stats_aggregates
from slicemeter.functions.times import arrival_second
from slicemeter.operators.merge import Combine, upsert_rows, take_new
from slicemeter.operators.windows import metric_map
from slicemeter.schemas import SERIES, WINDOWS
from slicemeter.sources import folders
from slicemeter.sources.store import PartitionedTable
from slicemeter.streaming.clock import (
    get_watermarked_valid_records,
    assign_open_windows,
)
from slicemeter.streaming.runner import StreamRunner, get_stream_id

_OPEN_PARTITION = "open"

# Number of table snapshots whose files are retained, for readers still using an older snapshot.
_COPIES_KEPT = 20

# Finalized rows move through these tiers. Each compaction merges _MERGED_AT_ONCE partitions from
# one tier into a single partition in the next.
_COMPACTION_TIERS = ("final", "merged", "settled")
_MERGED_AT_ONCE = 16

# A row is deferred (is_parked) if it first appears more than this many seconds before its deadline.
_DEFERRAL_SECONDS = 3600

# Deferred rows share a partition if this many leading bits of their deadlines match. That spans
# about half an hour of sender time, whether timestamps are in seconds or any smaller unit.
_DEFERRED_PARTITION_BITS = 20


class LiveTable:
    """A table with one row per key, maintained by an aggregation in update mode.

    Rows near their deadline share one partition, which each batch rewrites. Finalized rows move to
    a separate partition and are rewritten twice more by compaction. Rows with far-future timestamps
    go to deferred partitions by deadline, which are rewritten only when a batch touches them. The
    cost of a batch therefore does not grow with the size of the table.
    """

    def __init__(self, path: str, schema: str, keys: Sequence[str]) -> None:
        self.path = path
        self.schema = schema
        self.keys = keys
        self._table: PartitionedTable | None = None
        self._written: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current version of every row, whether open or finalized."""
        return self._open(spark).read(spark).drop("deadline", "clock", "is_parked")

    def upsert(
        self, changes: DataFrame, delivery_id: str, combine: Combine = take_new
    ) -> None:
        """Insert new rows and ``combine`` changed ones, skipping batches that were already applied.

        ``delivery_id`` identifies a micro-batch from ``StreamRunner``. In addition to the schema's
        columns, ``changes`` must have each row's ``deadline`` and ``clock``, the watermark implied
        by its latest input. Both are epoch seconds.
        """
        spark = changes.sparkSession
        deadline = col("deadline")
        table = self._table = self._table or self._open(spark)
        applied_ids = table.deliveries
        if applied_ids and get_stream_id(applied_ids[-1]) != get_stream_id(delivery_id):
            raise ValueError(f"{self.path} is kept by a stream with another checkpoint")
        if applied_ids and applied_ids[-1] >= delivery_id:
            return

        def combine_preserving_deferral(stored: Column, new: Column) -> Column:
            return combine(stored, new.withField("is_parked", stored["is_parked"]))

        # Spark accepts rows for one more batch after their deadline, so use the stored watermark.
        watermark = (
            table.read(spark, [_OPEN_PARTITION]).agg(F.max("clock")).first()[0] or 0
        )
        deferred_partitions = changes.agg(
            collect_set(_deferred_partition_name())
        ).first()[0]
        existing = table.read(spark, [_OPEN_PARTITION, *deferred_partitions])
        updates = changes.withColumn(
            "is_parked", deadline > col("clock") + _DEFERRAL_SECONDS
        )
        partition = (
            when(col("is_parked"), _deferred_partition_name())
            .when(deadline <= watermark, f"{_COMPACTION_TIERS[0]}-{delivery_id}")
            .otherwise(_OPEN_PARTITION)
        )
        rows = upsert_rows(
            existing, updates, self.keys, combine_preserving_deferral
        ).withColumn("part", partition)
        partitions_to_compact, target_tier = _select_partitions_to_compact(table)
        if partitions_to_compact:
            compacted = table.read(spark, partitions_to_compact).hint("rebalance")
            rows = rows.unionByName(
                compacted.withColumn("part", lit(f"{target_tier}-{delivery_id}"))
            )
        previous_paths = set(table.folders.values())
        table.replace_partitions(
            rows, col("part"), delivery_id, retired=partitions_to_compact
        )
        self._tidy(spark, previous_paths, set(table.folders.values()))

    def _tidy(
        self, spark: SparkSession, previous_paths: set[str], current_paths: set[str]
    ) -> None:
        """Vacuum expired files written by this instance. Files from earlier runs are never deleted."""
        self._superseded.append(self._written - current_paths)
        self._written = (self._written & current_paths) | (
            current_paths - previous_paths
        )
        if len(self._superseded) >= _COPIES_KEPT:
            for partition_path in self._superseded.popleft():
                version_path = partition_path.rpartition("/")[0]
                is_last_partition = len(folders.children(spark, version_path)) == 1
                folders.delete(
                    spark, version_path if is_last_partition else partition_path
                )

    def _open(self, spark: SparkSession) -> PartitionedTable:
        schema = f"{self.schema}, deadline bigint, clock bigint, is_parked boolean"
        return PartitionedTable(spark, self.path, schema)


def _select_partitions_to_compact(
    table: PartitionedTable,
) -> tuple[list[str], str | None]:
    """Return the oldest partitions of the first tier ready for compaction, and their target tier."""
    partition_names = sorted(table.folders)
    for tier, next_tier in pairwise(_COMPACTION_TIERS):
        tier_partitions = [
            name for name in partition_names if name.startswith(f"{tier}-")
        ]
        if len(tier_partitions) >= _MERGED_AT_ONCE:
            return tier_partitions[:_MERGED_AT_ONCE], next_tier
    return [], None


def _deferred_partition_name() -> Column:
    shift_bits = greatest(length(F.bin("deadline")) - _DEFERRED_PARTITION_BITS, lit(0))
    leading_bits = call_function("shiftright", col("deadline"), shift_bits)
    return concat_ws(
        "-", lit("parked"), call_function("shiftleft", leading_bits, shift_bits)
    )


def live_window_table(path: str) -> LiveTable:
    """Return the table of nested windows that ``upsert_windows`` maintains at ``path``."""
    return LiveTable(path, WINDOWS, (*SERIES, "window_end"))


def upsert_windows(
    records: DataFrame,
    grid: WindowGrid,
    lateness: int,
    path: str,
    runner: StreamRunner,
    disorder: int = 0,
) -> StreamingQuery:
    """Aggregate a stream of unvalidated records and upsert its windows, including open ones.

    Spark emits only the metrics that a batch changed. Each record therefore also contributes to a
    null-metric row, which is emitted on every update and holds the window's total sample count.
    """
    null_and_metric_entries = posexplode(array(lit(None), "metrics")).alias(
        "copy", "entries"
    )
    updated_stats = (
        assign_open_windows(
            get_watermarked_valid_records(records, disorder), grid, lateness
        )
        .select("*", null_and_metric_entries)
        .select("*", explode_outer("entries").alias("metric", "value"))
        .filter((col("copy") == 0) | is_finite(col("value")))
        .groupBy(*SERIES, "window_end", "closes_at", "metric")
        .agg(
            count("*").alias("records"),
            F.max(arrival_second() - disorder).alias("clock"),
            *stats_aggregates(col("value")),
        )
    )
    table = live_window_table(path)

    def upsert_batch(window_stats: DataFrame, delivery_id: str) -> None:
        windows = window_stats.groupBy(*SERIES, *window_bounds(grid.size)).agg(
            F.max("records").alias("sample_count"),
            metric_map().alias("metrics"),
            F.max("clock").alias("clock"),
        )
        changes = windows.withColumn(
            "deadline", saturating_add(col("window_end"), lateness)
        )
        table.upsert(changes, delivery_id, _merge_metrics)

    return runner.for_each_batch(updated_stats, upsert_batch, mode="update")


def _merge_metrics(stored: Column, new: Column) -> Column:
    metrics = map_zip_with(
        stored["metrics"],
        new["metrics"],
        lambda _name, old_stats, new_stats: coalesce(new_stats, old_stats),
    )
    return new.withField("metrics", metrics)
