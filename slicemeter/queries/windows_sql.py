"""DuckDB queries that compute the expected results of the batch window jobs."""

from slicemeter.queries.shared_sql import (
    HEADER,
    KEY,
    MEASURED,
    NOW,
    measurement_window_ctes,
    assign_windows_sql,
    window_ctes,
)

MINUTE_WINDOWS = f"WITH {measurement_window_ctes(60)} SELECT * FROM windows"

MOVING_WINDOWS = (
    f"WITH {MEASURED}, {window_ctes(assign_windows_sql(300, 60))} SELECT * FROM windows"
)

SHIFTED_WINDOWS = f"""
WITH {MEASURED}, {window_ctes(assign_windows_sql(150, 60, 1741559417))} SELECT * FROM windows"""

WARMUP_COUNTS = f"""
WITH {MEASURED}, {window_ctes(assign_windows_sql(180, 60))}
SELECT {KEY}, {HEADER}, window_end < 180 AS warming_up FROM heads"""

THREE_RESOLUTIONS = f"""
WITH {MEASURED}, {window_ctes(" UNION ALL ".join(assign_windows_sql(size) for size in (60, 300, 3600)))}
SELECT * FROM windows"""

DAILY_EVENT_STATS = f"""
WITH records AS (
    SELECT event_type, epoch_us(ts) // 1000000 AS ts,
           [e FOR e IN [{{'key': 'value', 'value': value}}] || coalesce([
                {{'key': 'props.' || pair[1], 'value': try_cast(pair[2] AS DOUBLE)}}
                FOR pair IN list_zip(json_keys(object), json_extract(object, '$.*'))
                IF json_type(pair[2]) <> 'VARCHAR'], [])
            IF isfinite(e.value)] AS readings
    FROM (SELECT *, try_cast(props AS JSON) AS object FROM events)
    WHERE event_type IS NOT NULL AND epoch_us(ts) >= 0
), {window_ctes(assign_windows_sql(86400), key="event_type")}
SELECT * EXCLUDE (window_duration_seconds) FROM windows"""

_WATERMARKS = """
SELECT tick_id, processor_id, tick_ts,
       greatest(coalesce(start_time, 0), (
           SELECT max(earlier.tick_ts) FROM watermark_ticks earlier
           WHERE earlier.processor_id = t.processor_id AND earlier.tick_id < t.tick_id
       )) AS watermark_before
FROM watermark_ticks t LEFT JOIN processor_settings USING (processor_id)"""

TICK_VERDICTS = f"""
SELECT *, coalesce(tick_ts > watermark_before, false) AS accepted FROM ({_WATERMARKS})"""

_AT_TICKS = f"""
    SELECT * FROM records JOIN (
        SELECT processor_id, tick_ts AS window_end,
               coalesce(window_duration, 60) AS window_duration_seconds
        FROM ({TICK_VERDICTS}) LEFT JOIN processor_settings USING (processor_id) WHERE accepted
    ) ON ts >= window_end - window_duration_seconds AND ts < window_end"""

TICK_WINDOWS = f"""
WITH {MEASURED}, {window_ctes(_AT_TICKS, key=f"processor_id, {KEY}")} SELECT * FROM windows"""

PROCESSOR_REPORT = f"""
WITH {MEASURED}, settings AS (
    SELECT processor_id, coalesce(window_duration, 60) AS size,
           coalesce(slide_interval, size) AS slide, coalesce(allowed_lateness, 10) AS lateness,
           coalesce(start_time, 0) AS origin, group_ttl_seconds AS ttl,
           coalesce(upper(empty_window_strategy) = 'ZERO_FILL', false) AS fills,
           CASE WHEN start_time <= 0 THEN 'bad_start_time'
                WHEN slide <= 0 OR slide > size THEN 'bad_slide' ELSE 'ok' END AS status
    FROM processor_settings
), heads AS (
    SELECT processor_id, {KEY}, window_end, count(*) AS samples, max(ts) AS last_ts
    FROM (SELECT *, origin + ((ts - origin) // slide + unnest(range(-1, size // slide + 3))) * slide
                    AS window_end
          FROM records, settings WHERE status = 'ok')
    WHERE window_end > origin AND ts >= window_end - size AND ts < window_end
      AND arrival < window_end + lateness AND window_end + lateness <= {NOW}
    GROUP BY ALL
), published AS (
    SELECT processor_id, {KEY}, window_end, max(samples) AS samples FROM (
        SELECT processor_id, {KEY}, window_end, samples FROM heads
        UNION ALL
        SELECT processor_id, {KEY}, unnest(generate_series(
                   window_end, least({NOW} - lateness, last_ts + ttl + slide - 1), slide)), 0
        FROM heads JOIN settings USING (processor_id) WHERE fills
    ) GROUP BY ALL
)
SELECT processor_id, status,
       CASE status WHEN 'ok' THEN count(*) FILTER (samples > 0) END AS data_windows,
       CASE status WHEN 'ok' THEN count(*) FILTER (samples = 0) END AS filled_windows,
       CASE status WHEN 'ok' THEN coalesce(sum(samples), 0)::BIGINT END AS samples
FROM settings LEFT JOIN published USING (processor_id) GROUP BY processor_id, status"""
