"""Partition sizing based on the on-disk size of the input."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from slicemeter.sources import folders

# Maximum number of files sampled to estimate the input size.
_MEASURED_FILES = 128


def stored_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of ``rows``, or return 0 if there are none."""
    files = sorted(rows.inputFiles())
    if not files:
        return 0
    sample = files[:: math.ceil(len(files) / _MEASURED_FILES)]
    sample_bytes = sum(
        folders.total_bytes(rows.sparkSession, unquote(file)) for file in sample
    )
    return sample_bytes * len(files) // len(sample)


def repartition_by_size(
    rows: DataFrame, key: str, stored_bytes_per_task: int
) -> DataFrame:
    """Repartition by ``key`` before a fan-out step, scaling the partition count with input size.

    AQE coalesces partitions by shuffle size, which is a poor estimate of such a step's memory use.
    The partition count is left to Spark only when one task per core is enough.
    """
    num_partitions = math.ceil(stored_bytes(rows) / stored_bytes_per_task)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(key)
    return rows.repartition(num_partitions, key)
