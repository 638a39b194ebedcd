"""Batch jobs that validate their input and store the result."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, count_if, lit, when

from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.archive import (
    CORRUPTION_TYPES,
    deduplicate_documents,
    validate_documents,
)
from slicemeter.operators.decode import parse_rejects
from slicemeter.operators.documents import parse_documents, with_documents
from slicemeter.operators.records import is_valid_record, valid_records
from slicemeter.operators.windows import aggregate_windows
from slicemeter.policy.rules import evaluate_for_all_roles
from slicemeter.policy.verdicts import enforce
from slicemeter.session import run_concurrently
from slicemeter.sources.store import save_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredWindows:
    """The stored windows and counts of the input rows excluded from them.

    Attributes:
        dropped_records: Number of rows missing a required tag or a valid timestamp.
        unplaced_records: Number of valid records whose window end would overflow BIGINT.
    """

    windows: DataFrame
    dropped_records: int
    unplaced_records: int


def store_record_windows(df: DataFrame, grid: WindowGrid, path: str) -> StoredWindows:
    """Validate raw records and write them as a table of nested windows. Reruns overwrite it."""
    # This scans only three narrow columns. An observed metric would double-count retried stages.
    is_out_of_range = is_valid_record() & grid.end_after(col("ts")).isNull()
    excluded_counts = df.agg(count_if(~is_valid_record()), count_if(is_out_of_range))
    windows, (dropped_count, out_of_range_count) = run_concurrently(
        df.sparkSession,
        lambda: save_table(
            aggregate_windows(valid_records(df), grid).drop("last_ts"), path
        ),
        excluded_counts.first,
    )
    logger.info(
        "dropped %d records without a required tag or a valid time", dropped_count
    )
    if out_of_range_count:
        logger.warning(
            "%d records lie after the last window that can be represented",
            out_of_range_count,
        )
    return StoredWindows(windows, dropped_count, out_of_range_count)


def quarantine_rejects(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write rejected messages with payloads to ``quarantine`` and totals per reason to ``counts``."""
    rejects = save_table(parse_rejects(messages), f"{output_dir}/quarantine")
    save_table(rejects.groupBy("reason").count(), f"{output_dir}/counts")
    return rejects


def audit_archive(archive: DataFrame, path: str) -> DataFrame:
    """Write each document once with its ``problems``, partitioned by validation ``state``.

    Corrupt documents go to ``state=quarantined``. Consumers read ``state=sound``.
    """
    is_corrupt = arrays_overlap("problems", lit(list(CORRUPTION_TYPES)))
    state = when(is_corrupt, "quarantined").otherwise("sound")
    documents = validate_documents(archive).withColumn("state", state)
    return save_table(documents, path, split_by=["state"])


def republish_by_role(archive: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write each role's view of the archive, partitioned by ``role_name``, and return it.

    Documents keep their ``publish_id`` so consumers can distinguish those identical after masking.
    """
    allowed = enforce(evaluate_for_all_roles(deduplicate_documents(archive), rules))
    documents = with_documents(allowed, extra=["publish_id"]).select(
        col("document").alias("value"), "role_name"
    )
    stored = save_table(documents, path, file_format="text", split_by=["role_name"])
    # Partition paths do not distinguish '' from null. Roles are never null, so restore ''.
    stored = stored.fillna("", subset=["role_name"])
    return parse_documents(stored, masked=True, extra="publish_id bigint")
