"""File and directory operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for other libraries."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    file_system, target = _resolve(spark, path)
    return file_system.getContentSummary(target).getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if ``folder`` is missing."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(target))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, target = _resolve(spark, folder)
    file_system.mkdirs(target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    folder, _, name = path.rpartition("/")
    file_system, temp_path = _resolve(spark, f"{folder}/_{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, f"{folder}/_{name}", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, target = _resolve(spark, path)
    stream = file_system.open(target)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, path: str, millisecond: int) -> None:
    """Set a file's modification time, given in epoch milliseconds."""
    file_system, target = _resolve(spark, path)
    file_system.setTimes(target, millisecond, -1)


def get_or_create_marker(spark: SparkSession, marker: str, proposed: object) -> str:
    """Return a marker's value, first storing ``proposed`` as a subdirectory name if it is unset."""
    if not children(spark, marker):
        create(spark, f"{marker}/{proposed}")
    return children(spark, marker)[0]


def get_or_create_id(spark: SparkSession, folder: str) -> str:
    """Return a random ID that is stable for the lifetime of the directory."""
    return get_or_create_marker(spark, f"{folder}/_identity", uuid.uuid4().hex[:12])


def delete(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a path. Use only on paths the caller wrote earlier in this run."""
    file_system, target = _resolve(spark, own_folder)
    file_system.delete(target, True)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    file_system, target = _resolve(spark, destination)
    if file_system.exists(target) or not file_system.rename(
        _resolve(spark, source)[1], target
    ):
        raise OSError(f"could not rename {source} to {destination}")
