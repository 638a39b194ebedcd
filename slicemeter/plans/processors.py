"""Run every processor in a settings table against the same stored records."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, when

from slicemeter.config import ProcessorGroup, ProcessorConfig, SettingError
from slicemeter.functions.grid import seconds
from slicemeter.operators.records import latest_arrival, valid_records
from slicemeter.operators.strategies import NAMED_STRATEGIES
from slicemeter.plans.publish import closed_windows, with_filled_windows
from slicemeter.schemas import PROCESSOR, WINDOWS
from slicemeter.session import defaults, staged
from slicemeter.sources.sizes import stored_bytes
from slicemeter.sources.store import empty_dataframe, save_table

logger = logging.getLogger(__name__)

OK = "ok"

# Maximum number of processors that share one scan. Their settings are inlined in the query plan.
PROCESSORS_PER_PASS = 64

# Maximum ratio of the largest to the smallest window size within a pass.
_SIZE_RATIO_PER_PASS = 64

# Use zstd because the combined output of all processors is several times larger than the input.
_COMPACT_FILES = {"spark.sql.parquet.compression.codec": "zstd"}

# Shuffles start with at least one partition per this many bytes of input on disk.
_STORED_BYTES_PER_PARTITION = 4 << 20


def config_from_settings(settings: Row) -> ProcessorConfig:
    """Build a config from a settings row, using defaults for nulls and unknown strategies."""
    options = {
        "size": settings.window_duration,
        "slide": settings.slide_interval,
        "lateness": settings.allowed_lateness,
        "strategy": NAMED_STRATEGIES.get(
            (settings.empty_window_strategy or "").upper()
        ),
        "ttl": settings.group_ttl_seconds,
        "start_time": settings.start_time,
    }
    return ProcessorConfig(
        **{name: value for name, value in options.items() if value is not None}
    )


def run_processors(records: DataFrame, settings: DataFrame, path: str) -> DataFrame:
    """Write the windows each processor would have published live and return a status report.

    The table at ``path`` is partitioned by ``processor_id``. A processor with invalid settings
    writes nothing; its report row has the rejection reason as ``status`` and null counts.
    """
    configs: dict[int, ProcessorConfig] = {}
    rejected: dict[str, list[int]] = {}
    for row in settings.toLocalIterator():
        try:
            configs[row.processor_id] = config_from_settings(row)
        except SettingError as error:
            logger.warning("processor %s is refused: %s", row.processor_id, error)
            rejected.setdefault(error.status, []).append(row.processor_id)

    now = latest_arrival(records)
    windows = empty_dataframe(records.sparkSession, f"{WINDOWS}, processor_id bigint")
    with defaults(
        records.sparkSession, _COMPACT_FILES | _task_size_settings(records)
    ), ExitStack() as stack:
        for group in _group_into_passes(configs):
            windows = windows.unionByName(
                _compute_published_windows(group, valid_records(records), now, stack)
            )
        saved_df = save_table(windows, path, split_by=["processor_id"])

    sample_count = col("sample_count")
    agg_exprs = {
        "data_windows": count_if(sample_count > 0),
        "filled_windows": count_if(sample_count == 0),
        "samples": F.sum(sample_count),
    }
    counts_df = saved_df.groupBy("processor_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    error_cases = (
        when(col("processor_id").isin(ids), name) for name, ids in rejected.items()
    )
    status = coalesce(*error_cases, lit(OK))
    return settings.join(counts_df, "processor_id", "left").select(
        "processor_id",
        status.alias("status"),
        *(when(status == OK, coalesce(name, lit(0))).alias(name) for name in agg_exprs),
    )


def _task_size_settings(df: DataFrame) -> dict[str, str]:
    """Return Spark settings for quarter-size tasks, with enough shuffle partitions to match.

    Spark sizes tasks by compressed bytes, but sorted panes and windows need over 10x that in memory.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, stored_bytes(df) // _STORED_BYTES_PER_PARTITION
    )
    return {
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }


def _group_into_passes(
    configs: dict[int, ProcessorConfig],
) -> Iterator[dict[int, ProcessorConfig]]:
    """Group similar window sizes, since the largest sets how much of a series a task aggregates."""
    group, min_size = {}, 0
    for processor_id, config in sorted(configs.items(), key=lambda item: item[1].size):
        if (
            len(group) == PROCESSORS_PER_PASS
            or config.size > _SIZE_RATIO_PER_PASS * min_size
        ):
            if group:
                yield group
            group, min_size = {}, config.size
        group[processor_id] = config
    if group:
        yield group


def _compute_published_windows(
    configs: dict[int, ProcessorConfig], records: DataFrame, now: int, stack: ExitStack
) -> DataFrame:
    processors = ProcessorGroup(list(configs.values()))
    windows = closed_windows(records, processors, now, count_late=False)
    if processors.fills:
        closed_df = stack.enter_context(staged(windows))
        fill_indices = [
            index for index, config in enumerate(processors.configs) if config.fills
        ]
        fill_input_df = closed_df.filter(col(PROCESSOR).isin(fill_indices))
        filled_df = with_filled_windows(fill_input_df, processors, now, only_empty=True)
        windows = closed_df.drop("last_ts").unionByName(filled_df)
    processor_id = array(*map(seconds, configs))[col(PROCESSOR)]
    return windows.withColumn("processor_id", processor_id).drop(PROCESSOR, "last_ts")
