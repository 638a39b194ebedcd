"""Operational and audit logs that a service writes alongside its output.

All logs contain the original tags, even those that a policy withholds from published windows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    map_keys,
    size,
    when,
    zeroifnull,
)

from slicemeter.functions.names import join_sorted_names, series_label
from slicemeter.policy.verdicts import DROP, HASH, REDACT, field_effect
from slicemeter.schemas import (
    HEADER_FIELDS,
    LANDED_RECORDS,
    SERIES,
    SERIES_FIELDS,
    WINDOW_HEADER,
)
from slicemeter.sources.store import append_delivery, read_deliveries

_WINDOW_COLUMNS = (*SERIES, "window_start", "window_end", "window_duration_seconds")
_SUMMARIES_SCHEMA = (
    f"{SERIES_FIELDS}, {HEADER_FIELDS}, label string, metric_names string"
)
_LATE_COUNTS_SCHEMA = (
    f"{SERIES_FIELDS}, window_start bigint, window_end bigint, window_duration_seconds bigint, "
    "late_count bigint"
)
_DECISIONS_SCHEMA = (
    f"source_id string, sink_id string, action string, role_name string, {SERIES_FIELDS}, "
    "window_end bigint, sample_count bigint, allowed boolean, rule_id bigint, "
    "dropped_fields bigint, redacted_fields bigint, hashed_fields bigint"
)


@dataclass(frozen=True)
class Journal:
    """The log tables under a service's folder. Writes are idempotent per delivery."""

    folder: str

    def log_rejects(self, rejects: DataFrame, delivery_id: str) -> None:
        """Log rejected messages and elements with their rejection reasons."""
        append_delivery(rejects, f"{self.folder}/rejects", delivery_id)

    def park(self, records: DataFrame, delivery_id: str) -> None:
        """Store in full the valid records whose window deadlines are out of range."""
        append_delivery(records, f"{self.folder}/parked", delivery_id)

    def log_blocked(self, blocked: DataFrame, delivery_id: str) -> None:
        """Log the windows that the policy blocked."""
        append_delivery(blocked, f"{self.folder}/blocked", delivery_id)

    def log_late(self, late_records: DataFrame, delivery_id: str) -> None:
        """Log late-record counts per window, given one row per late record and window."""
        counts = late_records.groupBy(*_WINDOW_COLUMNS).agg(
            count("*").alias("late_count")
        )
        append_delivery(counts, f"{self.folder}/late", delivery_id)

    def log_summaries(self, windows: DataFrame, delivery_id: str) -> None:
        """Log one summary row per nested window."""
        metric_names = join_sorted_names(map_keys("metrics")).alias("metric_names")
        summaries = windows.select(
            *SERIES, *WINDOW_HEADER, series_label(), metric_names
        )
        append_delivery(summaries, f"{self.folder}/summaries", delivery_id)

    def log_decisions(self, evaluated_windows: DataFrame, delivery_id: str) -> None:
        """Log each window's policy decision, including the caller if a service was queried."""

        def count_fields_with_effect(effect: str) -> Column:
            field_names = concat(lit(list(SERIES)), map_keys("metrics"))
            affected = F.filter(field_names, lambda name: field_effect(name) == effect)
            return when(col("verdict.allowed"), size(affected).cast("bigint"))

        decisions = evaluated_windows.select(
            *(["caller.*"] if "caller" in evaluated_windows.columns else []),
            *SERIES,
            "window_end",
            "sample_count",
            "verdict.allowed",
            "verdict.rule_id",
            count_fields_with_effect(DROP).alias("dropped_fields"),
            count_fields_with_effect(REDACT).alias("redacted_fields"),
            count_fields_with_effect(HASH).alias("hashed_fields"),
        )
        append_delivery(decisions, f"{self.folder}/decisions", delivery_id)

    def windows(self, spark: SparkSession) -> DataFrame:
        """Return the sample and late counts of each window with a summary or late records.

        ``published`` is false if the window was neither closed with records nor gap-filled.
        """
        late_counts = read_deliveries(spark, f"{self.folder}/late", _LATE_COUNTS_SCHEMA)
        return (
            read_deliveries(spark, f"{self.folder}/summaries", _SUMMARIES_SCHEMA)
            .unionByName(late_counts, allowMissingColumns=True)
            .groupBy(*_WINDOW_COLUMNS)
            .agg(
                series_label(),
                (count("sample_count") > 0).alias("published"),
                *(
                    zeroifnull(F.sum(name)).alias(name)
                    for name in ("sample_count", "late_count")
                ),
                coalesce(F.max("metric_names"), lit("")).alias("metric_names"),
            )
        )

    def parked(self, spark: SparkSession) -> DataFrame:
        """Read the out-of-range records, which a batch job can window as is or with corrected times."""
        return read_deliveries(spark, f"{self.folder}/parked", LANDED_RECORDS).drop(
            "delivery"
        )

    def decisions(self, spark: SparkSession) -> DataFrame:
        """Read the policy decisions, with each field counted under its strongest effect."""
        return read_deliveries(
            spark, f"{self.folder}/decisions", _DECISIONS_SCHEMA
        ).drop("delivery")
