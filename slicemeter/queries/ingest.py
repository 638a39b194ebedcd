"""Jobs that decode, validate, ingest and purge raw input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from slicemeter.analysis.intake import count_ingestion_outcomes, find_clock_faults
from slicemeter.functions.times import arrival_hour
from slicemeter.operators import decode
from slicemeter.operators.records import (
    latest_arrival,
    reading_count,
    explode_readings,
    retain_since,
)
from slicemeter.plans.batch import quarantine_rejects
from slicemeter.queries.inputs import (
    MIDNIGHT,
    MINUTE_PROCESSOR,
    PERIOD_START,
    read_table,
    stored_table,
    table_path,
)
from slicemeter.schemas import LANDED_RECORDS, REJECTS, SERIES
from slicemeter.session import work_folder
from slicemeter.sources.store import read_deliveries, save_table
from slicemeter.streaming.ingest import (
    health_table,
    ingest_messages,
    monitor_ingest_health,
)
from slicemeter.streaming.runner import StreamRunner


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's JSON shape, element count and object count."""
    return decode.describe_messages(read_table(spark, data_dir, "ingest_messages"))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all messages and return the valid records with their series key and timestamp."""
    records = decode.parse_envelopes(read_table(spark, data_dir, "ingest_messages"))
    return records.select("message_id", "element_index", *SERIES, "ts")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's timestamp in epoch seconds, along with its source format."""
    return decode.describe_timestamps(read_table(spark, data_dir, "ingest_messages"))


def extract_numeric_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid records into one row per numeric or boolean metric value."""
    records = decode.parse_records(read_table(spark, data_dir, "ingest_messages"))
    return explode_readings(records).select(
        "message_id", "element_index", "metric", col("value").alias("metric_value")
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages and elements and return each with its rejection reason."""
    messages = read_table(spark, data_dir, "ingest_messages")
    rejects = quarantine_rejects(messages, work_folder(spark, "rejects"))
    return rejects.select("message_id", "element_index", "reason")


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's metrics by JSON type, including those excluded from aggregation."""
    return decode.catalog_metrics(read_table(spark, data_dir, "ingest_messages"))


def record_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input elements by arrival hour and ingestion outcome for the one-minute processor."""
    messages = read_table(spark, data_dir, "ingest_messages")
    return count_ingestion_outcomes(
        messages, MINUTE_PROCESSOR, latest_arrival(messages)
    )


def sender_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clock faults that cause missing or incorrect window assignment, by device and type."""
    return find_clock_faults(read_table(spark, data_dir, "measurements"))


def purge_expired_records(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PERIOD_START + 3600,
    time_column: str = "ts",
) -> DataFrame:
    """Write measurements within the retention period to a new table, preserving all columns."""
    measurements = spark.read.parquet(table_path(data_dir, "measurements"))
    retained = retain_since(measurements, cutoff, time_column)
    return save_table(retained, work_folder(spark, "retained")).select(
        "record_id", *SERIES, "ts"
    )


def land_records_incrementally(
    spark: SparkSession, data_dir: str, *, stops: Sequence[int] = (MIDNIGHT + 30,)
) -> DataFrame:
    """Ingest messages incrementally (two runs by default) and count rows by hour and outcome."""
    work_dir = work_folder(spark, "landing")
    records_path = f"{work_dir}/records"
    quarantine_path = f"{work_dir}/quarantine"
    runner = StreamRunner(f"{work_dir}/checkpoint")
    for messages in stored_table(spark, data_dir, "ingest_messages").deliveries(stops):
        ingest_messages(
            messages, records_path, quarantine_path, runner
        ).awaitTermination()

    records = read_deliveries(spark, records_path, LANDED_RECORDS)
    rejects = read_deliveries(spark, quarantine_path, REJECTS)
    outcome = coalesce("reason", lit(decode.ACCEPTED)).alias("outcome")
    return (
        records.unionByName(rejects, allowMissingColumns=True)
        .select(
            arrival_hour(), outcome, "message_id", reading_count().alias("readings")
        )
        .groupBy("arrival_hour", "outcome")
        .agg(
            count("*").alias("row_count"),
            count_distinct("message_id").alias("message_count"),
            F.sum("readings").alias("reading_count"),
        )
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of volume, rejects and late records per topic partition and minute."""
    work_dir = work_folder(spark, "ingest-health")
    config = MINUTE_PROCESSOR
    path = f"{work_dir}/health"
    runner = StreamRunner(f"{work_dir}/checkpoint")
    for messages in stored_table(spark, data_dir, "ingest_messages").deliveries():
        monitor_ingest_health(
            messages, config.grid, config.lateness, path, runner
        ).awaitTermination()
    return health_table(path).read(spark)
