"""Backfill by running the full pipeline as a single batch job over stored messages."""

from pyspark.sql import DataFrame, SparkSession

from slicemeter.config import ProcessorGroup, ProcessorConfig
from slicemeter.operators.decode import (
    select_accepted,
    classify_elements,
    select_rejected,
)
from slicemeter.operators.documents import parse_documents
from slicemeter.operators.records import latest_arrival
from slicemeter.plans.publish import (
    closed_windows,
    publish_windows,
    with_filled_windows,
)
from slicemeter.policy.verdicts import blocked_windows
from slicemeter.session import run_concurrently, staged
from slicemeter.sources.store import load_table, save_table


def replay(
    messages: DataFrame,
    config: ProcessorConfig,
    output_dir: str,
    now: int | None = None,
) -> None:
    """Publish every window that is closed as of ``now``, including all late records.

    ``now`` defaults to the latest arrival time. Documents, rejects and the blocked-window log are
    written to the ``windows``, ``rejects`` and ``blocked`` tables under ``output_dir``. Reruns
    overwrite these tables, so windows are never duplicated.

    Each message is read and parsed once. The parsed elements are staged as Parquet, so the
    rejects, arrival time and window queries each read only the columns they need.
    """
    processors = ProcessorGroup([config])

    def publish(elements: DataFrame) -> None:
        as_of = latest_arrival(elements) if now is None else now
        windows = closed_windows(
            select_accepted(elements), processors, as_of, count_late=True
        )
        publish_windows(
            with_filled_windows(windows, processors, as_of),
            config.policy,
            lambda documents: save_table(
                documents, f"{output_dir}/windows", file_format="text"
            ),
            lambda evaluated_df: save_table(
                blocked_windows(evaluated_df), f"{output_dir}/blocked"
            ),
        )

    with staged(classify_elements(messages)) as elements:
        run_concurrently(
            messages.sparkSession,
            lambda: save_table(select_rejected(elements), f"{output_dir}/rejects"),
            lambda: publish(elements),
        )


def read_replayed(
    spark: SparkSession, output_dir: str, *, masked: bool = False
) -> DataFrame:
    """Read the latest replay output in ``output_dir`` as nested windows."""
    lines = load_table(
        spark, f"{output_dir}/windows", "value string", file_format="text"
    )
    return parse_documents(lines, masked=masked)
