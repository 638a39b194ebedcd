"""DuckDB SQL equivalents of the ingest jobs."""

from slicemeter.queries.shared_sql import ARRIVAL, DECODED, KEY, NOW

MESSAGE_SHAPES = f"""
WITH {DECODED}
SELECT message_id,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) IN ('OBJECT', 'ARRAY') THEN lower(json_type(document))
            ELSE 'scalar' END AS shape,
       coalesce(all_items, 0)::INT AS element_count, coalesce(objects, 0)::INT AS object_count,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM documents LEFT JOIN (
    SELECT message_id, count(*) AS all_items,
           count(*) FILTER (json_type(item) = 'OBJECT') AS objects
    FROM items GROUP BY ALL
) USING (message_id)"""

VALID_RECORDS = (
    f"WITH {DECODED} SELECT message_id, element_index, {KEY}, ts FROM records"
)

TIMESTAMP_FORMATS = f"""
WITH {DECODED}
SELECT message_id, element_index,
       CASE WHEN time_type = 'NULL' THEN 'missing' WHEN ts IS NULL THEN 'invalid'
            WHEN time_type <> 'VARCHAR' THEN 'epoch' WHEN iso.zone = '' THEN 'iso_plain'
            ELSE 'iso_zoned' END AS time_form, ts
FROM elements WHERE json_type(item) = 'OBJECT'"""

NUMERIC_READINGS = f"""
WITH {DECODED}
SELECT message_id, element_index, metric, value AS metric_value
FROM members WHERE isfinite(value)"""

REJECTS = f"WITH {DECODED} SELECT * FROM rejects"

METRIC_KINDS = f"""
WITH {DECODED}
SELECT event, metric, json_kind, json_kind IN ('number', 'boolean') AS aggregated,
       count(*) AS occurrences, count(DISTINCT ({KEY})) AS series_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM members GROUP BY ALL"""

ELEMENT_OUTCOMES = f"""
WITH {DECODED}
SELECT arrival // 3600 * 3600 AS arrival_hour, fate, count(*) AS element_count
FROM (SELECT message_id, reason AS fate FROM rejects
      UNION ALL
      SELECT message_id, CASE WHEN ts // 60 * 60 + 80 <= arrival THEN 'late'
                              WHEN ts // 60 * 60 + 80 <= {NOW} THEN 'published' ELSE 'pending' END
      FROM records)
JOIN documents USING (message_id) GROUP BY ALL"""

CLOCK_FAULTS = f"""
SELECT device_id, count(*) AS record_count, count(*) FILTER (coalesce(ts, -1) < 0) AS missing_times,
       count(*) FILTER (ts BETWEEN 0 AND 31535999) AS unset_times,
       count(*) FILTER (in_millis) AS millisecond_times,
       count(*) FILTER (ahead > 1 AND NOT in_millis) AS fast_times,
       max(ahead) FILTER (ahead > 1 AND NOT in_millis) AS max_lead
FROM (SELECT *, ts - {ARRIVAL} AS ahead, abs(ts / 1000 - {ARRIVAL}) < 31536000 AS in_millis
      FROM measurements)
GROUP BY ALL HAVING missing_times + unset_times + millisecond_times + fast_times > 0"""

RETAINED_RECORDS = f"""
SELECT record_id, {KEY}, ts FROM measurements WHERE coalesce(ts, 0) >= 1741561200"""

LANDING_COUNTS = f"""
WITH {DECODED}
SELECT arrival // 3600 * 3600 AS arrival_hour, outcome, count(*) AS row_count,
       count(DISTINCT message_id) AS message_count, sum(readings)::BIGINT AS reading_count
FROM (SELECT message_id, 'accepted' AS outcome, len(readings) AS readings FROM records
      UNION ALL SELECT message_id, reason, 0 FROM rejects)
JOIN documents USING (message_id) GROUP BY ALL"""

INGEST_HEALTH = f"""
WITH {DECODED}
SELECT topic_partition, arrival // 60 * 60 AS minute_start, count(*) AS message_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (document IS NULL) AS malformed_messages,
       coalesce(sum(rejected), 0)::BIGINT AS rejected_elements,
       coalesce(sum(accepted), 0)::BIGINT AS accepted_records,
       coalesce(sum(late), 0)::BIGINT AS late_records
FROM documents LEFT JOIN (
    SELECT message_id, count(reason) AS rejected, count(*) - count(reason) AS accepted,
           count(*) FILTER (reason IS NULL AND arrival >= ts // 60 * 60 + 80) AS late
    FROM elements GROUP BY ALL
) USING (message_id) GROUP BY ALL"""
