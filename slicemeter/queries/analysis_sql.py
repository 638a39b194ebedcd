"""DuckDB SQL for the analysis jobs that produce exact results."""

from slicemeter.queries.shared_sql import (
    KEY,
    MEASURED,
    STATS_OF_VALUE,
    measurement_window_ctes,
    assign_windows_sql,
)

LATE_RECORD_COUNTS = f"""
WITH {MEASURED}
SELECT {KEY}, window_end, count(*) FILTER (NOT late) AS sample_count,
       coalesce(sum(len(readings)) FILTER (NOT late), 0)::BIGINT AS reading_count,
       count(*) FILTER (late) AS late_count,
       count(*) FILTER (arrival >= ts // 60 * 60 + 130) AS lost_count
FROM (SELECT *, arrival >= window_end + 10 AS late FROM ({assign_windows_sql(120, 60)})) GROUP BY ALL"""

LATENESS_TRIALS = f"""
WITH {MEASURED}
SELECT window_duration_seconds, lateness_seconds, event, sum(n)::BIGINT AS record_count,
       sum(late)::BIGINT AS late_records, count(*) AS window_count,
       count(*) FILTER (late > 0) AS windows_changed, count(*) FILTER (late = n) AS windows_lost
FROM (SELECT {KEY}, window_duration_seconds, window_end, lateness_seconds, count(*) AS n,
             count(*) FILTER (arrival >= window_end + lateness_seconds) AS late
      FROM ({assign_windows_sql(60)} UNION ALL {assign_windows_sql(300)}),
           (SELECT unnest([0, 10, 20, 30, 60, 300])::BIGINT AS lateness_seconds)
      GROUP BY ALL)
GROUP BY ALL"""

LIVE_AND_REPLAY_STATS = f"""
WITH {measurement_window_ctes(60)}
SELECT {KEY}, window_end, metric,
       CASE WHEN first_arrival >= window_end + 20 THEN 'window_missed'
            WHEN live_count = 0 THEN 'metric_missed' ELSE 'changed' END AS difference,
       live_count, live_mean, live_max, replay_count, replay_mean, replay_max
FROM (SELECT {KEY}, window_end, metric, count(live) AS live_count, avg(live) AS live_mean,
             max(live) AS live_max, count(*) AS replay_count, avg(value) AS replay_mean,
             max(value) AS replay_max
      FROM (SELECT *, CASE WHEN arrival < window_end + 20 THEN value END AS live FROM readings)
      GROUP BY ALL)
JOIN (SELECT {KEY}, window_end, min(arrival) AS first_arrival FROM placed GROUP BY ALL)
USING ({KEY}, window_end) WHERE live_count < replay_count"""

ARRIVAL_PROFILE = f"""
WITH {MEASURED}, credible AS (
    SELECT {KEY}, arrival - ts AS delay, max(ts) OVER (
               PARTITION BY {KEY} ORDER BY epoch_us(arrived_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS setback
    FROM records WHERE arrival >= ts
)
SELECT {KEY}, record_count, future_records, coalesce(disordered, 0) AS out_of_order,
       greatest(setback, 0) AS max_setback, median_delay
FROM (SELECT {KEY}, count(*) AS record_count, count(*) FILTER (arrival < ts) AS future_records
      FROM records GROUP BY ALL)
LEFT JOIN (SELECT {KEY}, count(*) FILTER (setback > 0) AS disordered, max(setback) AS setback,
                  list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay
           FROM credible GROUP BY {KEY}) USING ({KEY})"""

WINDOW_SUMMARIES = f"""
WITH {measurement_window_ctes(60)}
SELECT {KEY}, window_start, window_end, snssai_sst || '/' || dnn || '/' || event AS label,
       sample_count, coalesce(string_agg(metric, ',' ORDER BY metric), '') AS metric_names
FROM windows GROUP BY ALL"""

LEVEL_ROLLUP = f"""
WITH {measurement_window_ctes(300)}
SELECT CASE grouping(snssai_sst, dnn) WHEN 0 THEN 'slice' WHEN 1 THEN 'slice_type'
            WHEN 2 THEN 'data_network' ELSE 'network' END AS level,
       snssai_sst, snssai_sd, dnn, window_end, metric,
       count(DISTINCT series) AS series_count, {STATS_OF_VALUE}
FROM (SELECT *, [{KEY}] AS series FROM readings)
GROUP BY window_end, metric,
         GROUPING SETS ((snssai_sst, snssai_sd, dnn), (snssai_sst), (dnn), ())"""

WORST_SERIES = f"""
WITH {measurement_window_ctes(300)}
SELECT window_end, metric, row_number() OVER (
           PARTITION BY window_end, metric ORDER BY round(metric_mean, 6) DESC, {KEY}
       )::INT AS place, {KEY}, metric_mean, metric_max, metric_count
FROM stats WHERE metric IN ('delay_ms', 'loss_pct') QUALIFY place <= 10"""

_WIDE_COLUMNS = ", ".join(
    f"""max(metric_mean) FILTER (metric = '{name}') AS {name}_mean,
        max(metric_std * sqrt(1 - 1 / metric_count)) FILTER (metric = '{name}') AS {name}_pstd,
        coalesce(max(metric_count) FILTER (metric = '{name}'), 0) AS {name}_count"""
    for name in ("down_mbps", "up_mbps", "delay_ms", "loss_pct")
)

WIDE_LINK_WINDOWS = f"""
WITH {measurement_window_ctes(60)}
SELECT snssai_sst, snssai_sd, dnn, window_end, sample_count, {_WIDE_COLUMNS}
FROM windows WHERE event = 'LINK_QUALITY' GROUP BY ALL"""


def _normalize_tag(tag: str) -> str:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        f"translate(nfc_normalize(trim({tag}, ' ')), '{letters}', '{letters.lower()}')"
    )


SPELLING_VARIANTS = f"""
WITH {MEASURED}
SELECT *, count(*) OVER family AS family_size,
       sum(record_count) OVER family::BIGINT AS family_records,
       record_count = max(record_count) OVER family AS is_main
FROM (SELECT {KEY}, count(*) AS record_count FROM records GROUP BY ALL)
WINDOW family AS (PARTITION BY {_normalize_tag("snssai_sst")}, ltrim({_normalize_tag("snssai_sd")}, '0'),
                               {_normalize_tag("dnn")}, {_normalize_tag("event")})
QUALIFY family_size > 1"""

METRIC_CHANGES = f"""
WITH {measurement_window_ctes(3600)}, steps AS (
    SELECT {KEY}, window_end AS later_end,
           lag(window_end) OVER (PARTITION BY {KEY} ORDER BY window_end) AS previous_end
    FROM heads QUALIFY previous_end IS NOT NULL
)
SELECT {KEY}, later_end AS window_end, metric, previous_end,
       CASE WHEN max(stats.window_end) = later_end THEN 'added' ELSE 'removed' END AS change
FROM steps JOIN stats USING ({KEY}) WHERE stats.window_end IN (previous_end, later_end)
GROUP BY {KEY}, later_end, metric, previous_end HAVING count(*) = 1"""

DEVIATION_SCORES = f"""
WITH {measurement_window_ctes(60)}
SELECT {KEY}, window_end, metric, metric_mean, count(*) AS baseline_windows,
       avg(earlier) AS baseline_mean, stddev_samp(earlier) AS baseline_std,
       (metric_mean - baseline_mean) / baseline_std AS score
FROM stats JOIN (
    SELECT {KEY}, metric, window_end + age AS window_end, metric_mean AS earlier
    FROM stats, generate_series(60, 1800, 60) AS ages(age)
) USING ({KEY}, metric, window_end)
GROUP BY {KEY}, window_end, metric, metric_mean
HAVING count(*) >= 5 AND max(earlier) - min(earlier) > 1e-6"""

METRIC_CORRELATIONS = f"""
WITH {measurement_window_ctes(300)}
SELECT {KEY}, a.metric AS metric_a, b.metric AS metric_b, count(*) AS window_count,
       CASE WHEN max(a.metric_mean) - min(a.metric_mean) > 1e-6
             AND max(b.metric_mean) - min(b.metric_mean) > 1e-6
            THEN corr(a.metric_mean, b.metric_mean) END AS correlation
FROM stats a JOIN stats b USING ({KEY}, window_end) WHERE a.metric < b.metric
GROUP BY {KEY}, a.metric, b.metric HAVING count(*) >= 10"""

SMOOTHED_MEANS = f"""
WITH RECURSIVE {measurement_window_ctes(60)}, steps AS MATERIALIZED (
    SELECT {KEY}, window_end, metric, metric_mean,
           row_number() OVER (PARTITION BY {KEY}, metric ORDER BY window_end) AS step
    FROM stats
), smoothed AS (
    SELECT *, metric_mean AS smoothed_mean FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, pow(0.8, (window_end - previous_end) / 60) * previous
                    + (1 - pow(0.8, (window_end - previous_end) / 60)) * metric_mean
    FROM steps JOIN (SELECT {KEY}, metric, step + 1 AS step, window_end AS previous_end,
                            smoothed_mean AS previous FROM smoothed) USING ({KEY}, metric, step)
)
SELECT * EXCLUDE (step) FROM smoothed"""

_GROUP = f"{KEY}, window_end, metric"
_CLIPPING_PASSES = ", ".join(f"""kept_{iteration} AS (
    SELECT {_GROUP}, value, total, passes + bool_or(far) OVER (PARTITION BY {_GROUP})::INT AS passes
    FROM (SELECT *, min(value) OVER g < max(value) OVER g AND
                    abs(value - avg(value) OVER g) > 3.000001 * stddev_samp(value) OVER g AS far
          FROM kept_{iteration - 1} WINDOW g AS (PARTITION BY {_GROUP}))
    QUALIFY NOT far)""" for iteration in range(1, 11))

CLIPPED_STATS = f"""
WITH {measurement_window_ctes(3600)}, kept_0 AS (
    SELECT {_GROUP}, value, count(*) OVER (PARTITION BY {_GROUP}) AS total, 0 AS passes
    FROM readings
), {_CLIPPING_PASSES}
SELECT {_GROUP}, passes AS rounds, total - count(*) AS clipped_count, {STATS_OF_VALUE}
FROM kept_10 GROUP BY {_GROUP}, passes, total"""

HEAVY_SERIES = f"""
WITH {MEASURED}
SELECT arrival_hour, {KEY}, sum(n) OVER (PARTITION BY arrival_hour)::BIGINT AS hour_records,
       n AS record_estimate
FROM (SELECT arrival // 3600 * 3600 AS arrival_hour, {KEY}, count(*) AS n FROM records GROUP BY ALL)
QUALIFY n * 100 >= hour_records"""
