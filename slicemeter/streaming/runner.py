"""Helpers for running checkpointed streaming queries."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from slicemeter.session import cached, defaults, run_concurrently
from slicemeter.sources import folders

# Receives a micro-batch and its delivery ID, '<stream_id>-<batch_id>'. The ID is stable across
# retries and is never reused by a stream with a different checkpoint.
BatchHandler = Callable[[DataFrame, str], None]

# A stream paired with either one handler for all rows or several (condition, handler) routes.
StreamBranch = tuple[DataFrame, BatchHandler | Sequence[tuple[Column, BatchHandler]]]

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a checkpoint location and trigger.

    Attributes:
        checkpoint: The shared directory that stores source offsets and state between runs.
        interval: Seconds between micro-batches. If unset, the query drains its source and stops.
    """

    checkpoint: str
    interval: float | None = None

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", path)
        )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each non-empty micro-batch, which is cached for reuse."""

        def on_batch(batch_df: DataFrame, delivery_id: str) -> None:
            if batch_df.count():
                handler(batch_df, delivery_id)

        return self._for_each(stream, on_batch, mode)

    def for_each_part(self, *branches: StreamBranch) -> StreamingQuery:
        """Run several streams as one query and route each stream's rows to its handlers.

        A stream's handlers share a single pass over it; each row goes to every matching handler.
        Handlers run concurrently, and the micro-batch is committed once all have succeeded.
        """
        union_names = _assign_union_column_names(
            stream.schema for stream, _ in branches
        )
        route_id = col("part")
        routed_streams, route_targets = [], []
        for (stream, handlers), aliases in zip(branches, union_names):
            routes = [(lit(True), handlers)] if callable(handlers) else handlers
            columns = [
                col(alias).alias(name) for alias, name in zip(aliases, stream.columns)
            ]
            route_ids = []
            for condition, handler in routes:
                route_ids.append(when(condition, len(route_targets)))
                route_targets.append((handler, columns))
            routed_df = stream.select("*", explode(array(*route_ids))).toDF(
                *aliases, "part"
            )
            routed_streams.append(routed_df.filter(route_id.isNotNull()))
        union_df, *remaining_dfs = routed_streams
        for df in remaining_dfs:
            union_df = union_df.unionByName(df, allowMissingColumns=True)
        route_filters = [route_id == index for index in range(len(route_targets))]

        def on_batch(batch_df: DataFrame, delivery_id: str) -> None:
            counts = batch_df.agg(*map(count_if, route_filters)).first()
            calls = (
                partial(
                    handler, batch_df.filter(route_filter).select(*columns), delivery_id
                )
                for (handler, columns), route_filter, count in zip(
                    route_targets, route_filters, counts
                )
                if count
            )
            run_concurrently(batch_df.sparkSession, *calls)

        return self._for_each(union_df, on_batch, "append")

    def _for_each(
        self, stream: DataFrame, handler: BatchHandler, mode: str
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``handler`` must begin by counting the rows.

        The count evaluates every partition, which commits its state even if an earlier attempt at
        the batch already completed all other work.
        """
        stream_id = folders.get_or_create_id(stream.sparkSession, self.checkpoint)

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                handler(batch_df, f"{stream_id}-{batch_id:010d}")

        return self._start(
            stream, stream.writeStream.outputMode(mode).foreachBatch(on_batch)
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval} seconds")
        with defaults(stream.sparkSession, _get_state_store_conf(stream.sparkSession)):
            return writer.option("checkpointLocation", self.checkpoint).start()


def get_stream_id(delivery_id: str) -> str:
    """Return the delivery ID prefix shared by all batches from the same checkpoint."""
    return delivery_id.rpartition("-")[0]


def _assign_union_column_names(schemas: Iterable[StructType]) -> list[list[str]]:
    """Return column aliases for each schema that minimize the number of columns in their union.

    Spark's cache compresses primitive columns but not structs, and uses four bytes per null.
    """
    shared_aliases, aliases_per_schema = {}, []
    for schema in schemas:
        type_counts, aliases = Counter(), []
        for field in schema:
            data_type = field.dataType.json()
            type_counts[data_type] += 1
            aliases.append(
                shared_aliases.setdefault(
                    (data_type, type_counts[data_type]), f"slot_{len(shared_aliases)}"
                )
            )
        aliases_per_schema.append(aliases)
    return aliases_per_schema


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings that a query captures at startup.

    State is stored off-heap, with row count tracking disabled to avoid an extra read per write.
    There is one state partition per core, because Spark cannot coalesce them later.
    """
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
