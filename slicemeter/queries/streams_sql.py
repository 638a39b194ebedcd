"""DuckDB reference queries for the streaming jobs over the measurements table."""

from slicemeter.queries.shared_sql import (
    KEY,
    MEASURED,
    NOW,
    on_time_condition,
    assign_windows_sql,
    window_ctes,
)

EVENT_TIME_WINDOWS = f"""
WITH {MEASURED}, {window_ctes(assign_windows_sql(60, where="ts <= arrival AND arrival < window_end + 10"))}
SELECT * EXCLUDE (window_duration_seconds) FROM windows
WHERE window_end <= (SELECT max(ts) - 10 FROM placed)"""

_FIRST_ARRIVALS = f"""{assign_windows_sql(60, where=on_time_condition(20))}
    QUALIFY row_number() OVER (PARTITION BY {KEY}, window_end, record_id ORDER BY arrived_at) = 1"""

DEDUPLICATED_WINDOWS = f"""
WITH {MEASURED}, {window_ctes(_FIRST_ARRIVALS)}
SELECT * EXCLUDE (window_duration_seconds) FROM windows"""

OPEN_AND_CLOSED_WINDOWS = f"""
WITH {MEASURED}, {window_ctes(assign_windows_sql(300, where="arrival < window_end + 30"))}
SELECT * FROM windows"""

LINK_AND_RADIO_WINDOWS = f"""
WITH {MEASURED}, {window_ctes(assign_windows_sql(60, where=on_time_condition(20)))}
SELECT snssai_sst, snssai_sd, dnn, window_end,
       coalesce(max(sample_count) FILTER (is_link), 0) AS link_samples,
       coalesce(max(sample_count) FILTER (NOT is_link), 0) AS radio_samples,
       max(metric_mean) FILTER (is_link AND metric = 'delay_ms') AS delay_ms_mean,
       max(metric_mean) FILTER (is_link AND metric = 'down_mbps') AS down_mbps_mean,
       max(metric_mean) FILTER (NOT is_link AND metric = 'rsrp_dbm') AS rsrp_dbm_mean,
       max(metric_mean) FILTER (NOT is_link AND metric = 'sinr_db') AS sinr_db_mean
FROM (SELECT *, event = 'LINK_QUALITY' AS is_link FROM windows)
WHERE event IN ('LINK_QUALITY', 'RADIO_SIGNAL') GROUP BY ALL"""

SERIES_EXPIRIES = f"""
WITH {MEASURED}, arrivals AS (
    SELECT {KEY}, arrival, (arrival + 359) // 60 * 60 AS expiry_tick,
           lead(arrival) OVER series AS next_arrival, sum(count(*)) OVER series AS so_far
    FROM records GROUP BY {KEY}, arrival WINDOW series AS (PARTITION BY {KEY} ORDER BY arrival)
)
SELECT {KEY}, expiry_tick, arrival AS last_arrival,
       (so_far - lag(so_far, 1, 0) OVER (PARTITION BY {KEY} ORDER BY arrival))::BIGINT
       AS record_count
FROM arrivals WHERE coalesce(next_arrival >= expiry_tick, true) AND expiry_tick <= {NOW}"""

DELIVERY_LEDGER = f"""
WITH {MEASURED}, {window_ctes(assign_windows_sql(300, where=on_time_condition(30)))}
SELECT {KEY}, window_start, window_end, sample_count, count(metric) AS metric_total,
       coalesce(sum(metric_count), 0)::BIGINT AS reading_total
FROM windows GROUP BY ALL"""

THRESHOLD_ALERTS = f"""
WITH {MEASURED}, {window_ctes(assign_windows_sql(60, where=on_time_condition(20)))}, breaches AS (
    SELECT *, window_end - 60 * row_number() OVER (PARTITION BY {KEY}, metric ORDER BY window_end)
              AS run
    FROM stats
    WHERE round(metric_mean, 6) > CASE metric WHEN 'delay_ms' THEN 30 WHEN 'loss_pct' THEN 1 END
), runs AS (
    SELECT {KEY}, metric, min(window_end) AS first_end, min(window_end) + 120 AS raised_end,
           max(window_end) AS last_end, count(*) AS window_count, max(metric_mean) AS peak_mean
    FROM breaches GROUP BY {KEY}, metric, run HAVING count(*) >= 3
)
SELECT runs.*, CASE WHEN last_end + 80 > {NOW} THEN 'open'
                    WHEN metric_count > 0 THEN 'recovered' ELSE 'silent' END AS status
FROM runs LEFT JOIN (SELECT *, window_end - 60 AS last_end FROM stats)
USING ({KEY}, metric, last_end)"""
