"""Policy evaluation from a rules table.

A rule matches a window if each of its non-null ``match_*`` columns equals the window's tag. The
'drop', 'redact' and 'hash' effects apply to the field named by the rule. Any other effect blocks
the window, so a misspelled effect fails closed instead of leaking data.
"""

import json
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    from_json,
    inline,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from slicemeter.functions.hints import evaluate_once
from slicemeter.policy.verdicts import DEFAULT_ROLE, FIELD_EFFECTS
from slicemeter.schemas import POLICY_RULES, SERIES

# Maps each tag to the rule column it is matched against.
CONDITIONS = dict(
    zip(SERIES, ("match_sst", "match_sd", "match_dnn", "match_event"), strict=True)
)

# Maximum number of rules inlined in the query plan; larger rule sets are joined.
MAX_INLINE_RULES = 512


@dataclass(frozen=True)
class RulePolicy:
    """A policy backed by a Parquet rules table, filtered by role and optionally by ``effect``.

    The table is reloaded for each batch of windows, so rule changes need no restart. If it
    cannot be read, the job fails and nothing is published.
    """

    path: str
    role: str = DEFAULT_ROLE
    effect: str | None = None

    def judge(self, windows: DataFrame) -> DataFrame:
        """Evaluate the rules against each window and add a ``verdict`` column."""
        rules = read_rules(windows.sparkSession, self.path).filter(
            col("role_name") == self.role
        )
        if self.effect is not None:
            rules = rules.filter(col("effect") == self.effect)
        matched_df = with_matching_rules(windows, rules)
        return matched_df.withColumn(
            "verdict", evaluate_once(verdict_from_rules(col("rules")))
        ).drop("rules")


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a rules table. Fail on null roles so a schema mismatch is not treated as 'no rules'."""
    role = coalesce("role_name", raise_error("a policy rule has no role_name"))
    return spark.read.schema(POLICY_RULES).parquet(path).withColumn("role_name", role)


def verdict_from_rules(rules: Column) -> Column:
    """Build a verdict from an array of matching rules, reporting the lowest blocking rule ID."""

    def get_field_names(effect: str) -> Column:
        field_names = F.filter(rules, lambda rule: rule["effect"] == effect)[
            "field_name"
        ]
        return array_compact(field_names).alias(effect)

    blocking_rules = F.filter(rules, lambda rule: ~_is_field_effect(rule["effect"]))
    rule_id = array_min(blocking_rules["rule_id"])
    return struct(
        (size(blocking_rules) == 0).alias("allowed"),
        concat(lit("denied by rule "), rule_id.cast("string")).alias("reason"),
        rule_id.alias("rule_id"),
        *map(get_field_names, FIELD_EFFECTS),
    )


def _is_field_effect(effect: Column) -> Column:
    return effect.isNotNull() & effect.isin(*FIELD_EFFECTS)


def with_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``rules`` array column with all rules that match each row's tags."""
    rule_rows = rules.limit(MAX_INLINE_RULES + 1).collect()
    if len(rule_rows) > MAX_INLINE_RULES:
        return _join_rules(df, rules)

    def matches_tags(rule: Column) -> Column:
        predicates = (
            rule[name].isNull() | (rule[name] == col(tag))
            for tag, name in CONDITIONS.items()
        )
        return reduce(and_, predicates)

    rules_json = json.dumps([rule.asDict() for rule in rule_rows])
    inline_rules = from_json(lit(rules_json), f"array<{rules.schema.simpleString()}>")
    return df.withColumn("rules", evaluate_once(F.filter(inline_rules, matches_tags)))


def _join_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules with one equi-join per distinct combination of constrained tags (at most 16)."""
    constraint_mask = array(*(col(name).isNotNull() for name in CONDITIONS.values()))
    empty_rules = array().cast(f"array<{rules.schema.simpleString()}>")
    matched_df = df.withColumn("rules", empty_rules)
    for (mask,) in rules.select(constraint_mask).distinct().collect():
        join_keys = [
            tag
            for tag, is_constrained in zip(SERIES, mask, strict=True)
            if is_constrained
        ]
        grouped_rules = (
            rules.filter(constraint_mask == lit(mask))
            .groupBy(*(col(CONDITIONS[tag]).alias(tag) for tag in join_keys))
            .agg(collect_list(struct(*rules.columns)).alias("found"))
        )
        if join_keys:
            matched_df = matched_df.join(grouped_rules, join_keys, "left")
        else:
            matched_df = matched_df.withColumn("found", grouped_rules.scalar())
        combined_rules = concat("rules", coalesce("found", empty_rules))
        matched_df = matched_df.select(*df.columns, combined_rules.alias("rules"))
    return matched_df


def evaluate_for_all_roles(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per window and ``role_name`` in ``rules``, with that role's ``verdict``."""
    roles = rules.agg(collect_set("role_name")).scalar()
    role_rules = F.filter("rules", lambda rule: rule["role_name"] == col("role_name"))
    return (
        with_matching_rules(windows, rules)
        .withColumn("roles", roles)
        .withColumn("role_name", explode("roles"))
        .withColumn("own_rules", evaluate_once(role_rules))
        .withColumn("verdict", evaluate_once(verdict_from_rules(col("own_rules"))))
        .select(*windows.columns, "role_name", "verdict")
    )


def rule_impact(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the series, windows and samples that each rule would affect in isolation.

    ``windows`` must have a ``metric_names`` column. Counts are pre-aggregated by series and field
    before rules are matched; a null field represents the whole window.
    """
    fields = array_append("metric_names", lit(None).cast("string"))
    counts_df = (
        windows.withColumn("field", explode(fields))
        .groupBy(*SERIES, "field")
        .agg(count("*").alias("windows"), F.sum("sample_count").alias("samples"))
    )
    field = col("field")
    rule_field = col("field_name")
    affects_all_windows = ~_is_field_effect(col("effect")) | rule_field.isin(*SERIES)
    agg_exprs = {
        "series_touched": count("*"),
        "windows_touched": F.sum("windows"),
        "samples_touched": F.sum("samples"),
    }
    impact_df = (
        with_matching_rules(counts_df, rules)
        .select(field, "windows", "samples", inline("rules"))
        .filter(
            when(affects_all_windows, field.isNull()).otherwise(field == rule_field)
        )
        .groupBy("rule_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    all_rules = rules.select("rule_id", "role_name", "effect")
    return all_rules.join(impact_df, "rule_id", "left").fillna(
        0, subset=list(agg_exprs)
    )
