"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries favor readability over performance and share no code with the jobs. They expect each
table to be registered as a view with the same name.
"""

KEY = "snssai_sst, snssai_sd, dnn, event"
HEADER = "window_start, window_end, window_duration_seconds, sample_count"
STATS = "metric_mean, metric_min, metric_max, metric_std, metric_count"

STATS_OF_VALUE = """
    avg(value) AS metric_mean, min(value) AS metric_min, max(value) AS metric_max,
    coalesce(stddev_samp(value), 0) AS metric_std, count(value) AS metric_count"""

ARRIVAL = "floor(epoch_us(arrived_at) / 1e6)::BIGINT"

# CTEs over the measurements table: `records` (each with a list of `readings`) and `clock`.
MEASURED = f"""
records AS (
    SELECT record_id, snssai_sst, coalesce(snssai_sd, '') AS snssai_sd, dnn,
           coalesce(event, '') AS event, ts, device_id, arrived_at, {ARRIVAL} AS arrival,
           coalesce([e FOR e IN map_entries(metrics) IF isfinite(e.value)], []) AS readings
    FROM measurements WHERE snssai_sst IS NOT NULL AND dnn IS NOT NULL AND ts >= 0
), clock AS (SELECT max({ARRIVAL}) AS now FROM measurements)"""

_ISO = (
    r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d(?::\d\d)?)(?:[.,]\d+)?(Z|[+-]\d\d:\d\d)?)?$"
)
_JSON_STRING = r'"(?:[^"\\]|\\.)*"'
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"

# Builds `records` and `clock` from raw messages, via the `documents`, `elements` and `members` CTEs.
DECODED = f"""
documents AS (
    SELECT *, {ARRIVAL} AS arrival,
           CASE WHEN json_valid(text) AND NOT regexp_matches(
                    regexp_replace(text, '{_JSON_STRING}', '', 'g'), '(?i)nan|inf')
                THEN text::JSON END AS document
    FROM (SELECT *, try(decode(payload)) AS text FROM ingest_messages)
), items AS (
    SELECT message_id, topic_partition, arrived_at, arrival,
           (generate_subscripts(list, 1) - 1)::INT AS element_index, unnest(list) AS item
    FROM (SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                         ELSE [document] END AS list
          FROM documents WHERE document IS NOT NULL)
), stated AS (
    SELECT *, item ->> '$.tags.snssai_sst' AS snssai_sst,
           coalesce(item ->> '$.tags.snssai_sd', '') AS snssai_sd,
           item ->> '$.tags.dnn' AS dnn, coalesce(item ->> '$.event', '') AS event,
           coalesce(json_type(item, '$.timestamp'), 'NULL') AS time_type,
           item ->> '$.timestamp' AS time_text,
           regexp_extract(item ->> '$.timestamp', '{_ISO}', ['day', 'time', 'zone']) AS iso
    FROM items
), elements AS (
    SELECT *, CASE WHEN seconds >= 0 THEN seconds END AS ts,
           CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
                WHEN snssai_sst IS NULL OR dnn IS NULL THEN 'missing_required_tag'
                WHEN seconds IS NULL OR seconds < 0 THEN 'bad_timestamp' END AS reason
    FROM (SELECT *, CASE
              WHEN time_type IN {_NUMBER} THEN
                  try_cast(floor(try_cast(time_text AS DOUBLE)) AS BIGINT)
              WHEN time_type = 'VARCHAR' THEN
                  epoch(try_cast(trim(iso.day || ' ' || iso.time) AS TIMESTAMP))::BIGINT
                  - CASE WHEN len(iso.zone) = 6 THEN (iso.zone[1] || '1')::INT
                         * (iso.zone[2:3]::INT * 3600 + iso.zone[5:6]::INT * 60) ELSE 0 END
              END AS seconds
          FROM stated)
), rejects AS (
    SELECT message_id, element_index, reason FROM elements WHERE reason IS NOT NULL
    UNION ALL SELECT message_id, 0, 'malformed_json' FROM documents WHERE document IS NULL
), members AS (
    SELECT *, CASE WHEN json_type(member) IN {_NUMBER} THEN 'number'
                   WHEN json_type(member) = 'VARCHAR' THEN 'string'
                   ELSE lower(coalesce(json_type(member), 'null')) END AS json_kind,
           CASE WHEN json_kind IN ('number', 'boolean') THEN try_cast(member AS DOUBLE) END AS value
    FROM (SELECT message_id, element_index, {KEY}, ts,
                 unnest(json_keys(item, '$.metrics')) AS metric,
                 unnest(json_extract(item, '$.metrics.*')) AS member
          FROM elements WHERE reason IS NULL AND json_type(item, '$.metrics') = 'OBJECT')
), records AS (
    SELECT message_id, element_index, {KEY}, ts, arrived_at, arrival,
           coalesce(found, []) AS readings
    FROM elements LEFT JOIN (
        SELECT message_id, element_index, list({{'key': metric, 'value': value}}) AS found
        FROM members WHERE isfinite(value) GROUP BY ALL
    ) USING (message_id, element_index)
    WHERE reason IS NULL
), clock AS (SELECT max({ARRIVAL}) AS now FROM ingest_messages)"""

NOW = "(SELECT now FROM clock)"


def assign_windows_sql(
    size: int, slide: int | None = None, origin: int = 0, where: str = "true"
) -> str:
    """Build a query that assigns each record to every window containing its timestamp."""
    slide = slide or size
    return f"""
    SELECT * FROM (
        SELECT *, {size}::BIGINT AS window_duration_seconds,
               {origin} + ((ts - {origin}) // {slide} + k) * {slide} AS window_end
        FROM records, range(-1, {size // slide + 3}) AS steps(k)
    ) WHERE window_end > {origin} AND ts >= window_end - {size} AND ts < window_end AND {where}"""


def on_time_condition(lateness: int) -> str:
    """Build a predicate matching on-time records in windows that have since closed."""
    return f"arrival < window_end + {lateness} AND window_end + {lateness} <= {NOW}"


def window_ctes(assignment_sql: str, key: str = KEY) -> str:
    """Build the `placed`, `readings`, `heads`, `stats` and flattened `windows` CTEs."""
    window_key = f"{key}, window_duration_seconds, window_end"
    return f"""
placed AS ({assignment_sql}
), readings AS (
    SELECT * EXCLUDE (entry), entry.key AS metric, entry.value AS value
    FROM (SELECT * EXCLUDE (readings), unnest(readings) AS entry FROM placed)
), heads AS (
    SELECT {window_key}, greatest(window_end - window_duration_seconds, 0) AS window_start,
           count(*) AS sample_count, max(ts) AS last_ts
    FROM placed GROUP BY ALL
), stats AS (SELECT {window_key}, metric, {STATS_OF_VALUE} FROM readings GROUP BY ALL
), windows AS (
    SELECT {key}, {HEADER}, metric, {STATS} FROM heads LEFT JOIN stats USING ({window_key})
)"""


def measurement_window_ctes(size: int) -> str:
    """Build all CTEs needed for tumbling windows over the measurements table."""
    return f"{MEASURED}, {window_ctes(assign_windows_sql(size))}"


def filled_cte(slide: int, until: str, ttl: int | None = None) -> str:
    """Build the `filled` CTE: the flattened windows plus the empty windows that follow them."""
    fill_end = (
        until if ttl is None else f"least({until}, last_ts + {ttl} + {slide} - 1)"
    )
    return f"""
empties AS (
    SELECT {KEY}, window_duration_seconds, empty_end, max(window_end) AS window_end
    FROM (SELECT *, unnest(generate_series(window_end, {fill_end}, {slide})) AS empty_end FROM heads
          UNION ALL SELECT *, window_end FROM heads)
    GROUP BY {KEY}, window_duration_seconds, empty_end HAVING max(window_end) < empty_end
), filled AS (
    SELECT * FROM windows
    UNION ALL
    SELECT {KEY}, greatest(empty_end - window_duration_seconds, 0), empty_end,
           window_duration_seconds, 0, metric, NULL, NULL, NULL, NULL, metric_count * 0
    FROM empties LEFT JOIN stats USING ({KEY}, window_duration_seconds, window_end)
)"""


# Join condition: rule `r` matches the tags of row `w`.
RULE_MATCHES = """
    (r.match_sst IS NULL OR r.match_sst = w.snssai_sst)
    AND (r.match_sd IS NULL OR r.match_sd = w.snssai_sd)
    AND (r.match_dnn IS NULL OR r.match_dnn = w.dnn)
    AND (r.match_event IS NULL OR r.match_event = w.event)"""

# Aggregates a row's matching rules `r` into a policy decision.
VERDICT = """
    min(r.rule_id) FILTER (r.effect NOT IN ('drop', 'hash', 'redact')) AS denied_by,
    coalesce(list(r.field_name) FILTER (r.effect = 'drop'), []) AS drops,
    coalesce(list(r.field_name) FILTER (r.effect = 'redact'), []) AS redactions,
    coalesce(list(r.field_name) FILTER (r.effect = 'hash'), []) AS hashes"""

# The `verdicts` CTE: evaluates the rules for the service's role against each series in `heads`.
VERDICTS = f"""
verdicts AS (
    SELECT w.*, {VERDICT}
    FROM (SELECT DISTINCT {KEY} FROM heads) w
    LEFT JOIN policy_rules r ON r.role_name = 'Processor' AND {RULE_MATCHES}
    GROUP BY ALL
)"""

PUBLISHED_TAGS = ", ".join(
    f"""CASE WHEN {tag} IS NULL OR list_contains(drops, '{tag}') THEN NULL
             WHEN list_contains(redactions, '{tag}') THEN '[REDACTED]'
             WHEN list_contains(hashes, '{tag}') THEN sha256({tag}) ELSE {tag} END AS {tag}"""
    for tag in KEY.split(", ")
)
