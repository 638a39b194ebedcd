"""DuckDB reference queries for the output of each service deployment."""

from slicemeter.queries.shared_sql import (
    DECODED,
    HEADER,
    KEY,
    NOW,
    PUBLISHED_TAGS,
    RULE_MATCHES,
    STATS,
    VERDICT,
    VERDICTS,
    filled_cte,
    on_time_condition,
    assign_windows_sql,
    window_ctes,
)

_MINUTES = assign_windows_sql(60, where=on_time_condition(20))
_REPLAYED = assign_windows_sql(60, origin=1741557617, where=f"window_end + 10 <= {NOW}")


def _published_windows_sql(assignment_sql: str) -> str:
    return f"WITH {DECODED}, {window_ctes(assignment_sql)} SELECT * FROM windows"


def _apply_policy_sql(source_cte: str) -> str:
    """Build the final CTEs and SELECT that apply the service's policy to flattened windows."""
    stat_columns = ", ".join(
        f"CASE WHEN masked IS NULL THEN {s} END AS {s}" for s in STATS.split(", ")
    )
    return f"""{VERDICTS}, remaining AS (
    SELECT {KEY}, window_end, metric,
           CASE WHEN list_contains(redactions, metric) THEN 'redact'
                WHEN list_contains(hashes, metric) THEN 'hash' END AS masked, {stat_columns}
    FROM {source_cte} JOIN verdicts USING ({KEY})
    WHERE metric IS NOT NULL AND NOT list_contains(drops, metric)
)
SELECT {PUBLISHED_TAGS}, {HEADER}, metric, masked, {STATS}
FROM (SELECT DISTINCT {KEY}, {HEADER} FROM {source_cte}) JOIN verdicts USING ({KEY})
LEFT JOIN remaining USING ({KEY}, window_end) WHERE denied_by IS NULL"""


LIVE_WINDOWS = _published_windows_sql(_MINUTES)

_TWO_SIZES = (
    f"{_MINUTES} UNION ALL {assign_windows_sql(300, where=on_time_condition(30))}"
)

LIVE_WINDOWS_OF_TWO_SIZES = _published_windows_sql(_TWO_SIZES)

POLICY_DECISIONS = f"""
WITH {DECODED}, {window_ctes(_TWO_SIZES)}, asked AS (
    SELECT CASE window_duration_seconds WHEN 60 THEN 'minute' ELSE 'five_minute' END AS source_id,
           'kafka' AS sink_id, 'write' AS action,
           CASE WHEN window_duration_seconds = 300 AND window_end > 1741564800 THEN 'Partner'
                ELSE 'Processor' END AS role_name,
           {KEY}, window_end, sample_count,
           list_concat({KEY.split(", ")}, list(metric) FILTER (metric IS NOT NULL)) AS names
    FROM windows GROUP BY {KEY}, window_duration_seconds, window_end, sample_count
), decided AS (
    SELECT w.*, {VERDICT}
    FROM asked w LEFT JOIN policy_rules r ON r.role_name = w.role_name AND {RULE_MATCHES}
    GROUP BY ALL
), applied AS (
    SELECT *, CASE WHEN denied_by IS NULL THEN [
                  CASE WHEN list_contains(drops, name) THEN 'drop'
                       WHEN list_contains(redactions, name) THEN 'redact'
                       WHEN list_contains(hashes, name) THEN 'hash' END FOR name IN names
              ] END AS effects
    FROM decided
)
SELECT source_id, sink_id, action, role_name, {KEY}, window_end, sample_count,
       denied_by IS NULL AS allowed, denied_by AS rule_id,
       len([e FOR e IN effects IF e = 'drop']) AS dropped_fields,
       len([e FOR e IN effects IF e = 'redact']) AS redacted_fields,
       len([e FOR e IN effects IF e = 'hash']) AS hashed_fields
FROM applied"""

SUMMARIES_AND_LATE_COUNTS = f"""
WITH {DECODED}, {window_ctes(_MINUTES)}, tallies AS (
    SELECT {KEY}, window_end, count(*) FILTER (arrival < window_end + 20) AS sample_count,
           count(*) FILTER (arrival >= window_end + 20) AS late_count
    FROM ({assign_windows_sql(60, where=f"window_end + 20 <= {NOW}")}) GROUP BY ALL
), named AS (
    SELECT {KEY}, window_end, string_agg(metric, ',' ORDER BY metric) AS names
    FROM stats GROUP BY ALL
)
SELECT {KEY}, window_end - 60 AS window_start, window_end,
       snssai_sst || '/' || dnn || '/' || event AS label, sample_count > 0 AS published,
       sample_count, late_count, coalesce(names, '') AS metric_names
FROM tallies LEFT JOIN named USING ({KEY}, window_end)"""

LIVE_WINDOWS_WITH_DEFAULT_LATENESS = _published_windows_sql(
    assign_windows_sql(60, where=on_time_condition(10))
)

LIVE_FILLED_WINDOWS = f"""
WITH {DECODED}, {window_ctes(assign_windows_sql(60, 30, where=on_time_condition(20)))}, {filled_cte(30, f"{NOW} - 20", ttl=120)}
SELECT * FROM filled"""

_ZEROS = ", ".join(f"coalesce({name}, 0) AS {name}" for name in STATS.split(", "))

LIVE_WINDOWS_WITH_USAGE_ZEROS = f"""
WITH {DECODED}, {window_ctes(_MINUTES)}, {filled_cte(60, f"{NOW} - 20", ttl=300)}
SELECT * FROM windows UNION ALL SELECT {KEY}, {HEADER}, metric, {_ZEROS} FROM filled
WHERE sample_count = 0 AND event = 'SESSION_USAGE' AND metric IS NOT NULL"""

LIVE_WINDOWS_UNDER_POLICY = (
    f"WITH {DECODED}, {window_ctes(_MINUTES)}, {_apply_policy_sql('windows')}"
)

WINDOWS_DUE_BY_WALL_CLOCK = _published_windows_sql(
    assign_windows_sql(
        60,
        where="arrival < window_end + 20 AND window_end + 20 <= epoch(current_timestamp)",
    )
)

REPLAYED_WINDOWS = _published_windows_sql(_REPLAYED)

REPLAYED_FILLED_WINDOWS_UNDER_POLICY = f"""
WITH {DECODED}, {window_ctes(_REPLAYED)}, {filled_cte(60, f"{NOW} - 10", ttl=300)},
{_apply_policy_sql("filled")}"""

_IS_REPLAYED = "window_end + 10 <= 1741564830"
_ON_TIME_FOR_PHASE = f"""window_end + 10 <= {NOW}
    AND arrival < CASE WHEN {_IS_REPLAYED} THEN 1741564830 ELSE window_end + 10 END"""
_TWO_PHASES = window_ctes(
    assign_windows_sql(60, origin=1741557617, where=_ON_TIME_FOR_PHASE)
)
_PHASE = f"CASE WHEN {_IS_REPLAYED} THEN 'replay' ELSE 'live' END AS phase"

REPLAYED_THEN_LIVE_WINDOWS = (
    f"WITH {DECODED}, {_TWO_PHASES} SELECT *, {_PHASE} FROM windows"
)

REPLAYED_THEN_LIVE_FILLED_WINDOWS = f"""
WITH {DECODED}, {_TWO_PHASES}, {filled_cte(60, f"{NOW} - 10", ttl=300)}
SELECT *, {_PHASE} FROM filled"""

_LIVE_OR_BACKFILLED = f"""window_end + 20 <= {NOW}
    AND (window_end > 1741564800 OR arrival < window_end + 20)"""

BACKFILLED_WINDOWS = f"""
WITH {DECODED}, {window_ctes(assign_windows_sql(60, where=_LIVE_OR_BACKFILLED))}
SELECT windows.*, CASE WHEN window_end <= 1741564800 THEN 'kept'
                       WHEN first_arrival < window_end + 20 THEN 'replaced'
                       ELSE 'inserted' END AS outcome
FROM windows JOIN (SELECT {KEY}, window_end, min(arrival) AS first_arrival FROM placed GROUP BY ALL)
USING ({KEY}, window_end)"""
