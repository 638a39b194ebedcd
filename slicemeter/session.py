"""Spark session helpers and shared storage for intermediate data."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from slicemeter.sources import folders

logger = logging.getLogger(__name__)

_COALESCE_CACHED_PLANS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def build_session(app_name: str = "slicemeter") -> SparkSession:
    """Start a session; the master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slicemeter-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique working directory path under the shared root."""
    folder = f"{shared_root(spark).rstrip('/')}/slicemeter/{purpose}-{uuid.uuid4().hex}"
    logger.info("writing %s to %s", purpose, folder)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in shared storage to truncate lineage and survive executor loss."""
    return _write_and_read(rows, work_folder(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a new shared directory and delete it on exit.

    Unlike caching, this suits data of any size and avoids recomputation after executor loss.
    """
    folder = work_folder(rows.sparkSession, "staged")
    staged_df = _write_and_read(rows, folder)
    try:
        yield staged_df
    finally:
        folders.delete(rows.sparkSession, folder)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions as concurrent Spark jobs to make use of idle cores.

    The jobs inherit the caller's job group and are cancelled with it. After all have finished,
    return their results or raise the error of the first failed action in argument order.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same configuration, plus ``settings`` as defaults.

    Use this for lazy plans that would be evaluated after a ``defaults`` block has exited.
    """
    session = spark.newSession()
    for key, value in {
        **settings,
        **spark.conf.getAll,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    with defaults(rows.sparkSession, _COALESCE_CACHED_PLANS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
