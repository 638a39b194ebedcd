"""DuckDB reference queries for the gap filling and series lifetime jobs."""

from slicemeter.queries.shared_sql import (
    HEADER,
    KEY,
    MEASURED,
    filled_cte,
    measurement_window_ctes,
    assign_windows_sql,
    window_ctes,
)

_PERIOD = window_ctes(
    assign_windows_sql(60, origin=1741557600, where="window_end <= 1741572000")
)

FILLED_PERIOD = (
    f"WITH {MEASURED}, {_PERIOD}, {filled_cte(60, '1741572000')} SELECT * FROM filled"
)

FILLED_UNTIL_EXPIRY = f"""
WITH {measurement_window_ctes(60)}, {filled_cte(60, "(SELECT max(window_end) FROM heads)", ttl=300)}
SELECT * FROM filled"""

USAGE_ZEROS = f"""
SELECT {KEY}, {HEADER}, metric, 0e0 AS metric_mean, 0e0 AS metric_min, 0e0 AS metric_max,
       0e0 AS metric_std, metric_count
FROM ({FILLED_PERIOD}) WHERE sample_count = 0 AND event = 'SESSION_USAGE' AND metric IS NOT NULL"""

INTERPOLATED_MEANS = f"""
WITH {measurement_window_ctes(60)}, spans AS (
    SELECT {KEY}, metric, window_end AS a, lead(window_end) OVER track AS b,
           metric_mean AS at_a, lead(metric_mean) OVER track AS at_b
    FROM stats WINDOW track AS (PARTITION BY {KEY}, metric ORDER BY window_end)
)
SELECT {KEY}, a + step AS window_end, metric, at_a AS carried_mean,
       at_a + (at_b - at_a) * step / (b - a) AS linear_mean
FROM spans, range(60, 600, 60) AS steps(step) WHERE b - a <= 600 AND a + step < b"""

SILENT_GAPS = f"""
WITH {measurement_window_ctes(60)}, named AS (
    SELECT {KEY}, window_end, last_ts,
           coalesce(string_agg(metric, ',' ORDER BY metric), '') AS last_fields
    FROM heads LEFT JOIN stats USING ({KEY}, window_end) GROUP BY ALL
)
SELECT {KEY}, window_end AS gap_start,
       lead(window_end) OVER (PARTITION BY {KEY} ORDER BY window_end) - 60 AS gap_end,
       (gap_end - gap_start) // 60 AS empty_windows, last_ts, last_fields
FROM named QUALIFY gap_end > gap_start"""


def _lifetime_ctes(ttls: str) -> str:
    """Build the `numbered` and `lives` CTEs, which sessionize records for each TTL in a SQL list."""
    return f"""{MEASURED}, marked AS (
    SELECT {KEY}, ttl, ts, (ts + ttl + 59) // 60 * 60 AS expiry,
           coalesce(ts >= lag(expiry) OVER (PARTITION BY {KEY}, ttl ORDER BY ts), true) AS starts
    FROM records, (SELECT unnest({ttls})::BIGINT AS ttl)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY {KEY}, ttl ORDER BY ts)::BIGINT AS life_number
    FROM marked
), lives AS (
    SELECT {KEY}, ttl, life_number, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) AS record_count, max(expiry) AS expiry_tick,
           list(DISTINCT ts // 60 * 60 + 60) AS data_ticks
    FROM numbered GROUP BY ALL
)"""


SERIES_LIFETIMES = (
    f"WITH {_lifetime_ctes('[300]')} SELECT * EXCLUDE (ttl, data_ticks) FROM lives"
)

TRACKED_SERIES = f"""
WITH {_lifetime_ctes("[300]")}
SELECT tick, count(*) AS tracked, count(*) FILTER (list_contains(data_ticks, tick)) AS reporting,
       count(*) FILTER (tick - 60 <= first_ts) AS started,
       count(*) FILTER (tick = expiry_tick) AS expiring
FROM (SELECT *, unnest(generate_series(first_ts // 60 * 60 + 60, expiry_tick, 60)) AS tick
      FROM lives)
GROUP BY ALL"""

TTL_TRIALS = f"""
WITH {_lifetime_ctes("[60, 300, 900, 3600, 86400]")}
SELECT ttl AS ttl_seconds, event, count(DISTINCT ({KEY})) AS series_count,
       count(*) FILTER (life_number > 1) AS revivals, sum(len(data_ticks))::BIGINT AS data_windows,
       sum(expiry_tick // 60 - first_ts // 60 - len(data_ticks))::BIGINT AS filled_windows
FROM lives GROUP BY ALL"""
