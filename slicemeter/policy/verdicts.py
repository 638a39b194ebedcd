"""Policy verdicts and their enforcement on windows.

A policy only adds a ``verdict`` column, which states whether the window is blocked and which
fields to drop, redact or hash. Enforcement is shared by all policies. A field name applies to both
the tag and the metric with that name. Window bounds and sample counts are never modified.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    format_string,
    lit,
    map_filter,
    sha2,
    transform_values,
    when,
)

from slicemeter.schemas import SERIES, STAT_MEMBERS, WINDOW_HEADER

# Field-level effects, highest precedence first, and the placeholder for redacted values.
DROP, REDACT, HASH = FIELD_EFFECTS = ("drop", "redact", "hash")
REDACTED = "[REDACTED]"

# The role the service publishes under by default.
DEFAULT_ROLE = "Processor"

VERDICT_TYPE = (
    "struct<allowed: boolean, reason: string, rule_id: bigint, "
    "drop: array<string>, redact: array<string>, hash: array<string>>"
)


class Policy(Protocol):
    """Interface for evaluating a policy against nested windows."""

    def judge(self, windows: DataFrame) -> DataFrame:
        """Add a ``verdict`` column of ``VERDICT_TYPE``. Raise if evaluation fails."""


def field_effect(field_name: Column) -> Column:
    """Return the highest-precedence effect for a field in the row's verdict, or null if none."""
    verdict = col("verdict")
    return coalesce(
        *(
            when(array_contains(verdict[effect], field_name), effect)
            for effect in FIELD_EFFECTS
        )
    )


def tag_digest(value: Column) -> Column:
    """Return the SHA-256 of a tag's UTF-8 value as lowercase hex."""
    return sha2(value, 256)


def stats_digest(stats: Column) -> Column:
    """Return the SHA-256 of metric stats, rounded to ten digits to absorb summation-order error."""
    serialized = format_string(
        "%.9e|%.9e|%.9e|%.9e|%d", *(stats[name] for name in STAT_MEMBERS)
    )
    return sha2(serialized, 256)


def _mask_tag(name: str) -> Column:
    value = col(name)
    effect = field_effect(lit(name))
    return (
        when(effect.isNull() | value.isNull(), value)
        .when(effect == REDACT, REDACTED)
        .when(effect == HASH, tag_digest(value))
    )


def enforce(evaluated_df: DataFrame) -> DataFrame:
    """Filter to allowed windows and drop, redact or hash fields according to each verdict.

    Dropped tags are set to null. Redacted and hashed metrics move to ``masked_metrics``, with a
    placeholder or digest replacing their statistics.
    """

    def mask_metric(name: Column, stats: Column) -> Column:
        return when(field_effect(name) == REDACT, REDACTED).otherwise(
            stats_digest(stats)
        )

    unmasked = map_filter("metrics", lambda name, _stats: field_effect(name).isNull())
    to_mask = map_filter(
        "metrics", lambda name, _stats: field_effect(name).isin(REDACT, HASH)
    )
    output_cols = {tag: _mask_tag(tag) for tag in SERIES}
    output_cols |= {
        "metrics": unmasked,
        "masked_metrics": transform_values(to_mask, mask_metric),
    }
    return (
        evaluated_df.filter("verdict.allowed")
        .withColumns(output_cols)
        .drop("verdict", "last_ts")
    )


def blocked_windows(evaluated_df: DataFrame) -> DataFrame:
    """Return a log entry for each blocked window, with the reason and rule ID."""
    blocked_df = evaluated_df.filter(~col("verdict.allowed"))
    return blocked_df.select(
        *SERIES, *WINDOW_HEADER, "verdict.reason", "verdict.rule_id"
    )
