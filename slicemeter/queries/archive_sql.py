"""DuckDB SQL equivalents of the archive jobs."""

from slicemeter.queries.shared_sql import KEY, STATS
from slicemeter.queries.windows_sql import MINUTE_WINDOWS

_DOCUMENTS = """
documents AS (
    SELECT DISTINCT ON (publish_id)
           * REPLACE (coalesce(snssai_sd, '') AS snssai_sd, coalesce(event, '') AS event),
           ceil(window_end / 3600)::BIGINT * 3600 AS hour_end
    FROM window_archive WHERE snssai_sst IS NOT NULL AND dnn IS NOT NULL
), entries AS (
    SELECT *, e.key AS metric, e.value.mean AS metric_mean, e.value.min AS metric_min,
           e.value.max AS metric_max, e.value.std AS metric_std, e.value.count AS metric_count
    FROM (SELECT * EXCLUDE (metrics), unnest(map_entries(metrics)) AS e FROM documents)
    WHERE metric_count > 0 AND isfinite(metric_mean) AND isfinite(metric_min)
      AND isfinite(metric_max) AND isfinite(metric_std)
)"""


def _merge_stats_sql(source: str, group_key: str) -> str:
    """Build a query that pools flattened statistics in two passes: mean, then standard deviation."""
    return f"""
    SELECT {group_key}, metric, any_value(centre) AS metric_mean, min(low) AS metric_min,
           max(high) AS metric_max,
           CASE WHEN sum(n) = 1 THEN 0 ELSE
               sqrt(sum((n - 1) * std ^ 2 + n * (mean - centre) ^ 2) / (sum(n) - 1))
           END AS metric_std,
           sum(n)::BIGINT AS metric_count
    FROM (SELECT {group_key}, metric, metric_mean AS mean, metric_min AS low, metric_max AS high,
                 metric_std AS std, metric_count AS n,
                 sum(n * mean) OVER whole / sum(n) OVER whole AS centre
          FROM {source} WINDOW whole AS (PARTITION BY {group_key}, metric))
    GROUP BY {group_key}, metric"""


_WINDOW = f"{KEY}, window_duration_seconds, window_end"

MERGED_REPLICAS = f"""
WITH {_DOCUMENTS}
SELECT * FROM (
    SELECT {_WINDOW}, count(*) AS documents, sum(sample_count)::BIGINT AS sample_count
    FROM documents GROUP BY ALL
) LEFT JOIN ({_merge_stats_sql("entries", _WINDOW)}) USING ({_WINDOW})"""

HOURLY_ROLLUP = f"""
WITH {_DOCUMENTS}
SELECT * FROM (
    SELECT {KEY}, hour_end, count(DISTINCT window_end) FILTER (sample_count > 0) AS data_windows,
           sum(sample_count)::BIGINT AS sample_count
    FROM documents WHERE window_duration_seconds = 60 GROUP BY ALL
) LEFT JOIN ({_merge_stats_sql("entries WHERE window_duration_seconds = 60", f"{KEY}, hour_end")})
USING ({KEY}, hour_end)"""

DOCUMENT_PROBLEMS = """
WITH entries AS (
    SELECT publish_id, sample_count, e.*
    FROM (SELECT *, unnest(map_values(metrics)) AS e FROM window_archive) WHERE e IS NOT NULL
)
SELECT publish_id, 'repeated' AS problem FROM window_archive GROUP BY publish_id HAVING count(*) > 1
UNION SELECT publish_id, 'missing_tag' FROM window_archive
      WHERE snssai_sst || snssai_sd || dnn || event IS NULL
UNION SELECT publish_id, 'bad_bounds' FROM window_archive
      WHERE window_start <> greatest(0, window_end - window_duration_seconds)
UNION SELECT publish_id, 'bad_count' FROM window_archive WHERE sample_count < 0
UNION SELECT publish_id, 'bad_count' FROM entries
      WHERE count IS NULL OR count < 0 OR count > sample_count
UNION SELECT publish_id, 'bad_statistics' FROM entries
      WHERE count = 0 AND coalesce(mean, min, max, std) IS NOT NULL
         OR count > 0 AND (isfinite(mean) AND isfinite(min) AND isfinite(max) AND isfinite(std)
                           AND min <= max AND std >= 0) IS NOT TRUE"""

AMENDED_ARCHIVE = f"""
WITH sides AS (
    SELECT 'stored' AS side, {KEY}, window_end, sample_count, metric, {STATS}
    FROM ({MERGED_REPLICAS}) WHERE window_duration_seconds = 60
    UNION ALL
    SELECT 'new', {KEY}, window_end, sample_count, metric, {STATS} FROM ({MINUTE_WINDOWS})
)
SELECT * FROM (
    SELECT {KEY}, window_end,
           CASE WHEN count(*) = 2 THEN 'updated' WHEN min(side) = 'new' THEN 'inserted'
                ELSE 'unchanged' END AS outcome,
           sum(sample_count)::BIGINT AS sample_count
    FROM (SELECT DISTINCT side, {KEY}, window_end, sample_count FROM sides)
    GROUP BY {KEY}, window_end
) LEFT JOIN ({_merge_stats_sql("sides WHERE metric IS NOT NULL", f"{KEY}, window_end")})
USING ({KEY}, window_end)"""
