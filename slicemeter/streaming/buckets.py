"""Bucketed stateful processing that reduces Python call overhead for many series.

Spark calls a stateful processor, and reads and writes its state, once per key. To limit that cost,
series are hashed into a fixed number of buckets, and the bucket is the grouping key. Each bucket
stores the state of all its series as one value, with one timer for the earliest deadline.
"""

import json
from abc import abstractmethod
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from slicemeter.functions.grid import NEVER
from slicemeter.sources import folders

_BUCKETS_PER_CORE = 4

# A bucket's state: maps each series key to a named tuple of JSON-serializable values.
StateByKey = dict[tuple, tuple]


def bucket_count(spark: SparkSession, checkpoint: str) -> int:
    """Return a stream's bucket count, fixed on the first run like its state partition count."""
    default_count = _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    return int(
        folders.get_or_create_marker(spark, f"{checkpoint}/_buckets", default_count)
    )


def group_by_bucket(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> GroupedData:
    """Group rows by the hash bucket of their key columns."""
    return df.withColumn("bucket", pmod(xxhash64(*keys), lit(num_buckets))).groupBy(
        "bucket"
    )


def iter_python_rows(pdf: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    """Iterate over rows of the given columns as tuples of native Python values."""
    return zip(*(pdf[name].tolist() for name in columns), strict=True)


class BucketProcessor(StatefulProcessor):
    """Manages a bucket's per-series states, each of which has a ``deadline`` in epoch seconds."""

    def __init__(self, state_type: type) -> None:
        self._track_type = state_type

    @abstractmethod
    def advance(
        self, states: StateByKey, batches: Iterator[pd.DataFrame], watermark: int
    ) -> Iterator[pd.DataFrame]:
        """Apply any input rows to ``states``, advance to ``watermark``, and yield the output."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._state = handle.getValueState("series", "timer bigint, tracks string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        states = self.recall()
        yield from self.advance(
            states, rows, timerValues.getCurrentWatermarkInMs() // 1000
        )
        self.keep(states)

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        yield from self.handleInputRows(key, iter(()), timerValues)

    def recall(self) -> StateByKey:
        """Load the bucket's states and delete its timer. ``keep`` registers the next timer."""
        stored_state = self._state.get()
        if stored_state is None:
            return {}
        expiry_ms, states_json = stored_state
        self._handle.deleteTimer(expiry_ms)
        return {
            tuple(key): self._track_type(*values)
            for key, values in json.loads(states_json)
        }

    def keep(self, states: StateByKey) -> None:
        """Save ``states`` and set a timer for the earliest deadline; clear the state if empty."""
        if not states:
            self._state.clear()
            return
        expiry_ms = min(1000 * min(state.deadline for state in states.values()), NEVER)
        self._state.update((expiry_ms, json.dumps(list(states.items()))))
        self._handle.registerTimer(expiry_ms)
