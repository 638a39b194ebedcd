"""A persistent table of nested windows that supports upserts from later deliveries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, least, lit, map_zip_with, when

from slicemeter.functions.grid import WindowGrid
from slicemeter.functions.statistics import merge_stats
from slicemeter.operators.merge import Combine, upsert_rows, take_new
from slicemeter.schemas import SERIES, WINDOWS
from slicemeter.session import staged
from slicemeter.sources.store import PartitionedTable

# Windows from the year 2100 onward come from faulty clocks. They share one partition to bound
# the partition count.
_MAX_EPOCH_SECONDS = 4102444800

_KEY_COLUMNS = [*SERIES, "window_start", "window_end", "window_duration_seconds"]


@dataclass(frozen=True)
class WindowTable:
    """A window table partitioned by end time into intervals of ``period`` seconds.

    A delivery reads and rewrites only the affected partitions. Each delivery is applied atomically
    and at most once per name, so an interrupted or repeated merge is safe to retry.
    ``changed_by`` is the last delivery to modify a row; ``was_inserted`` is true for an insert.
    """

    spark: SparkSession
    path: str
    period: int = 86400

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._open().read(self.spark)

    def replace(self, windows: DataFrame, delivery: str) -> None:
        """Upsert windows, overwriting existing rows with the same key."""
        self._merge(windows, delivery, take_new)

    def add(self, windows: DataFrame, delivery: str) -> None:
        """Upsert windows, merging statistics on a match. Assumes disjoint source records."""
        self._merge(windows, delivery, _merge_windows)

    def _open(self) -> PartitionedTable:
        schema = f"{WINDOWS}, changed_by string, was_inserted boolean"
        return PartitionedTable(self.spark, self.path, schema)

    def _merge(self, windows: DataFrame, delivery: str, combine: Combine) -> None:
        table = self._open()
        if delivery in table.deliveries:
            return

        def update_matched(stored: Column, new: Column) -> Column:
            return combine(stored, new.withField("was_inserted", lit(False)))

        period = WindowGrid(self.period).floor(
            least("window_end", lit(_MAX_EPOCH_SECONDS))
        )
        audit_cols = {"changed_by": lit(delivery), "was_inserted": lit(True)}
        with staged(
            windows.select(*_KEY_COLUMNS, "sample_count", "metrics")
        ) as source_df:
            target_df = table.read(
                self.spark, source_df.agg(collect_set(period)).first()[0]
            )
            merged_df = upsert_rows(
                target_df,
                source_df.withColumns(audit_cols),
                _KEY_COLUMNS,
                update_matched,
            )
            # Rebalance so tasks don't each write a small file per period created by clock skew.
            rebalanced_df = merged_df.withColumn("period", period).hint(
                "rebalance", "period"
            )
            table.replace_partitions(rebalanced_df.drop("period"), period, delivery)


def _merge_windows(stored: Column, new: Column) -> Column:
    metrics = map_zip_with(
        stored["metrics"],
        new["metrics"],
        lambda _name, left, right: merge_stats(left, right),
    )
    sample_count = stored["sample_count"] + new["sample_count"]
    return new.withField("sample_count", sample_count).withField("metrics", metrics)


def change_type(
    delivery: str, *, inserted: str, changed: str, untouched: str
) -> Column:
    """Label each window table row as inserted, updated or unchanged by the latest delivery."""
    return (
        when(col("changed_by") != delivery, untouched)
        .when(col("was_inserted"), inserted)
        .otherwise(changed)
    )
