"""DuckDB SQL equivalents of the policy jobs."""

from slicemeter.queries.shared_sql import (
    KEY,
    PUBLISHED_TAGS,
    RULE_MATCHES,
    STATS,
    VERDICT,
    VERDICTS,
    measurement_window_ctes,
)

_TAG_NAMES = "['snssai_sst', 'snssai_sd', 'dnn', 'event']"

_WINDOWS = f"""{measurement_window_ctes(300)}, {VERDICTS}, fields AS (
    SELECT {KEY}, window_end, 'tag' AS section, unnest({_TAG_NAMES}) AS field_name,
           unnest([{KEY}]) AS tag_value
    FROM heads
    UNION ALL BY NAME
    SELECT {KEY}, window_end, 'metric' AS section, metric AS field_name, {STATS} FROM stats
), named AS (
    SELECT {KEY}, window_end, sample_count,
           coalesce(list(metric) FILTER (metric IS NOT NULL), []) AS names
    FROM windows GROUP BY ALL
)"""


def _join_sorted(list_expr: str) -> str:
    return f"coalesce(array_to_string(list_sort({list_expr}), ','), '')"


FIELD_LIST = f"WITH {_WINDOWS} SELECT * FROM fields"

ACCESS_VERDICTS = f"""
WITH {_WINDOWS}
SELECT {KEY}, window_end, sample_count, denied_by IS NULL AS allowed, denied_by AS rule_id
FROM heads JOIN verdicts USING ({KEY})"""

KEPT_FIELDS = f"""
WITH {_WINDOWS}
SELECT {KEY}, window_end, sample_count, {_join_sorted("tags")} AS kept_tags,
       {_join_sorted("metrics")} AS kept_metrics,
       4 + len(names) - len(tags) - len(metrics) AS dropped_fields
FROM (SELECT *, [n FOR n IN {_TAG_NAMES} IF NOT list_contains(drops, n)] AS tags,
             [n FOR n IN names IF NOT list_contains(drops, n)] AS metrics
      FROM named JOIN verdicts USING ({KEY}))"""

# Metric digests are excluded because they depend on number formatting.
HASHED_TAGS = f"""
WITH {_WINDOWS}
SELECT {KEY}, window_end, section, field_name, list_contains(hashes, field_name) AS hashed,
       CASE WHEN hashed THEN sha256(tag_value) ELSE tag_value END AS tag_value
FROM fields JOIN verdicts USING ({KEY})"""

_UNLESS_REDACTED = ", ".join(
    f"CASE WHEN token IS NULL THEN {name} END AS {name}"
    for name in ("tag_value", *STATS.split(", "))
)

REDACTED_FIELDS = f"""
WITH {_WINDOWS}
SELECT {KEY}, window_end, section, field_name,
       CASE WHEN list_contains(redactions, field_name) THEN '[REDACTED]' END AS token,
       {_UNLESS_REDACTED}
FROM fields JOIN verdicts USING ({KEY})"""

RULE_IMPACT = f"""
WITH {_WINDOWS}
SELECT rule_id, role_name, effect,
       count(DISTINCT ({KEY})) FILTER (window_end IS NOT NULL) AS series_touched,
       count(window_end) AS windows_touched,
       coalesce(sum(sample_count), 0)::BIGINT AS samples_touched
FROM policy_rules r LEFT JOIN named w ON {RULE_MATCHES}
 AND (effect NOT IN ('drop', 'hash', 'redact') OR list_contains(names || {_TAG_NAMES}, field_name))
GROUP BY ALL"""

ARCHIVE_BY_ROLE = f"""
WITH judged AS (
    SELECT w.*, {VERDICT}
    FROM (SELECT DISTINCT role_name, publish_id, {KEY}, window_end, sample_count,
                 coalesce(map_keys(metrics), []) AS names
          FROM window_archive, (SELECT DISTINCT role_name FROM policy_rules)) w
    LEFT JOIN policy_rules r ON r.role_name = w.role_name AND {RULE_MATCHES}
    GROUP BY ALL
)
SELECT role_name, publish_id, {PUBLISHED_TAGS}, window_end, sample_count,
       {_join_sorted("[n FOR n IN kept IF NOT list_contains(masks, n)]")} AS clear_metrics,
       {_join_sorted("[n FOR n IN kept IF list_contains(masks, n)]")} AS masked_metrics
FROM (SELECT *, [n FOR n IN names IF NOT list_contains(drops, n)] AS kept,
             redactions || hashes AS masks
      FROM judged WHERE denied_by IS NULL)"""
