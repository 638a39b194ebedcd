"""Stored input tables, read in batch or replayed as a stream."""

import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod

from slicemeter.functions.times import arrival_second, seconds_to_timestamp
from slicemeter.session import session_with, work_folder
from slicemeter.sources import folders
from slicemeter.sources.store import empty_dataframe, staging_folder

# Target micro-batch size for replays, in on-disk bytes per core. Streaming state has a fixed
# number of partitions, so the batch size is what bounds task memory.
DELIVERY_BYTES_PER_CORE = 8 << 20

# Lower target for ``costly_rows`` tables: 1 MB of stored messages can close over 30 MB of windows.
_COSTLY_DELIVERY_BYTES_PER_CORE = 4 << 20

# Approximate limit on rows per core in a micro-batch, regardless of compression ratio.
_DELIVERY_ROWS_PER_CORE = 200_000

# Below this many on-disk bytes per core, a table has too few row groups to keep all cores busy.
_REPARTITION_BYTES_PER_CORE = 4 << 20

# On-disk bytes scanned per task. Aggregating or shuffling them takes up to 20 times as much space.
_SCAN_BYTES_PER_TASK = 16 << 20


def write_in_arrival_order(df: DataFrame, folder: str, file_count: int) -> None:
    """Write ``df`` to a new directory as files range-partitioned by ``arrived_at``.

    The file stream source orders files by modification time, so those times are set in arrival
    order. The watermark then never passes an unread row, however few files a micro-batch reads.
    """
    spark = df.sparkSession
    staging_path = staging_folder(folder)
    df.repartitionByRange(file_count, "arrived_at").write.parquet(staging_path)
    names = sorted(
        folders.children(spark, staging_path), key=lambda name: int(name.split("-")[1])
    )
    for mtime_ms, name in enumerate(names, time.time_ns() // 1_000_000 - len(names)):
        folders.set_modification_time(spark, f"{staging_path}/{name}", mtime_ms)
    folders.rename(spark, staging_path, folder)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet file or directory with a declared schema.

    Set ``costly_rows`` when rows are much more expensive to process than their on-disk size
    suggests, as with compressed JSON. A small table is then repartitioned across all cores by
    ``arrived_at``; a large one skips that shuffle and is replayed in smaller micro-batches.
    """

    spark: SparkSession
    path: str
    schema: str
    costly_rows: bool = False

    def read(self) -> DataFrame:
        """Read the full table.

        Any repartitioning is by arrival minute, so partial aggregation of windows stays effective.
        """
        if (
            not self.costly_rows
            or self._bytes_per_core() >= _REPARTITION_BYTES_PER_CORE
        ):
            return self._scan()
        cores = self.spark.sparkContext.defaultParallelism
        partition_id = pmod(floor(arrival_second() / 60), lit(cores))
        return self._scan().repartitionById(cores, partition_id.cast("int"))

    def deliveries(self, stop_times: Sequence[int] = ()) -> Iterator[DataFrame]:
        """Replay the table in ``arrived_at`` order, yielding a streaming DataFrame for each run.

        The caller drains the stream on each run and resumes from its checkpoint on the next. A run
        ends before each of the ``stop_times`` (epoch seconds) and uses as many micro-batches as its
        size requires. Data is read from an ordered copy, which is deleted after the last run.
        """
        cores = self.spark.sparkContext.defaultParallelism
        replay_path = work_folder(self.spark, "feed")
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", cores
        )
        file_count = self.replay_file_count()
        try:
            for run_index, run_df in enumerate(self.between(stop_times)):
                write_in_arrival_order(run_df, f"{replay_path}/{run_index}", file_count)
                yield reader.parquet(f"{replay_path}/[0-9]*")
        finally:
            folders.delete(self.spark, replay_path)

    def replay_file_count(self) -> int:
        """Return the number of replay files needed when a micro-batch reads one file per core."""
        limit = (
            _COSTLY_DELIVERY_BYTES_PER_CORE
            if self.costly_rows
            else DELIVERY_BYTES_PER_CORE
        )
        cores = self.spark.sparkContext.defaultParallelism
        batches_by_rows = self._scan().count() / cores / _DELIVERY_ROWS_PER_CORE
        return (
            math.ceil(max(self._bytes_per_core() / limit, batches_by_rows, 1)) * cores
        )

    def between(self, boundaries: Sequence[int]) -> Iterator[DataFrame]:
        """Split the table by ``arrived_at`` at the given epoch seconds and yield each range."""
        table_df = self._scan()
        arrived_at = col("arrived_at")
        for start, end in pairwise([None, *sorted(set(boundaries)), None]):
            df = (
                table_df
                if start is None
                else table_df.filter(arrived_at >= seconds_to_timestamp(start))
            )
            yield (
                df if end is None else df.filter(arrived_at < seconds_to_timestamp(end))
            )

    def _scan(self) -> DataFrame:
        """Scan the table. Large tables use smaller splits unless the session sets a split size."""
        if self._bytes_per_core() <= _SCAN_BYTES_PER_TASK:
            return self.spark.read.schema(self.schema).parquet(self.path)
        split_conf = {"spark.sql.files.maxPartitionBytes": str(_SCAN_BYTES_PER_TASK)}
        scan_df = (
            session_with(self.spark, split_conf)
            .read.schema(self.schema)
            .parquet(self.path)
        )
        # The split size comes from the session that opened the files. The union rebinds the
        # DataFrame to the original session.
        return empty_dataframe(self.spark, scan_df.schema).union(scan_df)

    def _bytes_per_core(self) -> float:
        cores = self.spark.sparkContext.defaultParallelism
        return folders.total_bytes(self.spark, self.path) / cores
