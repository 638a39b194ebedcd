"""Jobs that apply individual parts of the output policy to five-minute windows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, map_keys, size, when

from slicemeter.functions.names import join_sorted_names
from slicemeter.functions.statistics import pack_stats
from slicemeter.operators.windows import aggregate_windows, aggregate_metric_names
from slicemeter.plans.batch import republish_by_role
from slicemeter.policy import verdicts
from slicemeter.policy.fields import METRIC_SECTION, from_fields, to_fields
from slicemeter.policy.rules import RulePolicy, rule_impact
from slicemeter.queries.inputs import FIVE_MINUTES, read_records, read_table, table_path
from slicemeter.schemas import SERIES, STAT_COLUMNS
from slicemeter.session import materialize, run_concurrently, staged, work_folder
from slicemeter.sources.store import save_table

_WINDOW = (*SERIES, "window_end")
_FIELD = (*_WINDOW, "section", "field_name")


def _enforce(
    spark: SparkSession,
    data_dir: str,
    role: str,
    effect: str | None,
    report: Callable[[DataFrame], DataFrame],
    *logs: Callable[[DataFrame], object],
) -> DataFrame:
    """Enforce the rules with the given effect, write the resulting windows and return the report.

    The ``report`` and ``logs`` callbacks receive the original windows with their verdicts. These
    still contain restricted data, so the staged copy is deleted afterwards.
    """
    policy = RulePolicy(table_path(data_dir, "policy_rules"), role, effect)
    windows = aggregate_windows(read_records(spark, data_dir), FIVE_MINUTES)
    with staged(policy.judge(windows)) as evaluated_df:
        return run_concurrently(
            spark,
            lambda: materialize(report(evaluated_df), "report"),
            partial(
                save_table,
                verdicts.enforce(evaluated_df),
                work_folder(spark, "allowed"),
            ),
            *(partial(log, evaluated_df) for log in logs),
        )[0]


def policy_field_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten windows to one row per field, writing both the flat and re-nested tables."""
    work_dir = work_folder(spark, "fields")
    windows = aggregate_windows(read_records(spark, data_dir), FIVE_MINUTES)
    fields = save_table(to_fields(windows), f"{work_dir}/fields")
    save_table(from_fields(fields), f"{work_dir}/windows")
    return fields.select(*_FIELD, "tag_value", *STAT_COLUMNS)


def policy_gate(
    spark: SparkSession, data_dir: str, *, role: str = verdicts.DEFAULT_ROLE
) -> DataFrame:
    """Write allowed windows, log blocked windows and return each window's verdict."""

    def build_report(evaluated_df: DataFrame) -> DataFrame:
        return evaluated_df.select(
            *_WINDOW, "sample_count", "verdict.allowed", "verdict.rule_id"
        )

    def log_blocked(evaluated_df: DataFrame) -> None:
        save_table(
            verdicts.blocked_windows(evaluated_df), work_folder(spark, "blocked")
        )

    return _enforce(spark, data_dir, role, None, build_report, log_blocked)


def policy_filter_fields(
    spark: SparkSession, data_dir: str, *, role: str = verdicts.DEFAULT_ROLE
) -> DataFrame:
    """Write windows with restricted fields dropped and return each window's retained fields."""
    tags = lit(list(SERIES))
    metrics = map_keys("metrics")
    kept_tags, kept_metrics = (
        array_except(names, "verdict.drop") for names in (tags, metrics)
    )
    dropped_count = size(tags) - size(kept_tags) + size(metrics) - size(kept_metrics)

    def build_report(evaluated_df: DataFrame) -> DataFrame:
        return evaluated_df.select(
            *_WINDOW,
            "sample_count",
            join_sorted_names(kept_tags).alias("kept_tags"),
            join_sorted_names(kept_metrics).alias("kept_metrics"),
            dropped_count.cast("bigint").alias("dropped_fields"),
        )

    return _enforce(spark, data_dir, role, verdicts.DROP, build_report)


def policy_hash_fields(
    spark: SparkSession, data_dir: str, *, role: str = verdicts.DEFAULT_ROLE
) -> DataFrame:
    """Write windows with hashed fields replaced by digests and return one row per field."""
    is_hashed = verdicts.field_effect(col("field_name")).isNotNull()
    value = col("tag_value")
    is_hashed_metric = is_hashed & (col("section") == METRIC_SECTION)

    def build_report(evaluated_df: DataFrame) -> DataFrame:
        return to_fields(evaluated_df).select(
            *_FIELD,
            is_hashed.alias("hashed"),
            when(is_hashed, verdicts.tag_digest(value))
            .otherwise(value)
            .alias("tag_value"),
            when(is_hashed_metric, verdicts.stats_digest(pack_stats())).alias(
                "metric_digest"
            ),
        )

    return _enforce(spark, data_dir, role, verdicts.HASH, build_report)


def policy_redact_fields(
    spark: SparkSession, data_dir: str, *, role: str = verdicts.DEFAULT_ROLE
) -> DataFrame:
    """Write windows with redacted fields replaced by a token and return one row per field."""
    is_redacted = verdicts.field_effect(col("field_name")).isNotNull()

    def build_report(evaluated_df: DataFrame) -> DataFrame:
        return to_fields(evaluated_df).select(
            *_FIELD,
            when(is_redacted, verdicts.REDACTED).alias("token"),
            *(
                when(~is_redacted, col(name)).alias(name)
                for name in ("tag_value", *STAT_COLUMNS)
            ),
        )

    return _enforce(spark, data_dir, role, verdicts.REDACT, build_report)


def policy_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much output each rule would affect, including rules with no matches."""
    window_metrics = aggregate_metric_names(read_records(spark, data_dir), FIVE_MINUTES)
    return rule_impact(window_metrics, read_table(spark, data_dir, "policy_rules"))


def republish_archive_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive under each role's rules and return the windows published per role."""
    published = republish_by_role(
        read_table(spark, data_dir, "window_archive"),
        read_table(spark, data_dir, "policy_rules"),
        work_folder(spark, "roles"),
    )
    return published.select(
        "role_name",
        "publish_id",
        *_WINDOW,
        "sample_count",
        join_sorted_names(map_keys("metrics")).alias("clear_metrics"),
        join_sorted_names(map_keys("masked_metrics")).alias("masked_metrics"),
    )
