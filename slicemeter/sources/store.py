"""Output storage that is safe across retries, interruptions and reruns.

Every write goes to a hidden staging directory and is committed atomically by a single rename.
Nothing is overwritten: a table is a directory of numbered versions, and readers use the latest.
Like Spark's own checkpoints, this requires an atomic rename and a single writer per output.
"""

import json
import re
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from slicemeter.sources import folders

Schema = StructType | str

# Maximum interval, in versions, between manifests of a table's partition locations.
_VERSIONS_PER_MANIFEST = 16
_MANIFEST = "_manifest.json"


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def staging_folder(folder: str) -> str:
    """Return a unique hidden sibling path for staging a write to ``folder``."""
    return f"{folder.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"


def write_once(rows: DataFrame, folder: str, *, file_format: str = "parquet") -> None:
    """Write ``rows`` to a new directory, or do nothing if an earlier attempt committed it."""
    if not folders.exists(rows.sparkSession, folder):
        _write_new(rows, folder, file_format, split_by=())


def append_delivery(
    rows: DataFrame, path: str, delivery_id: str, *, file_format: str = "parquet"
) -> None:
    """Add rows to an append-only output. The write is idempotent per ``delivery_id``."""
    write_once(
        rows, f"{path}/delivery={quote(delivery_id, safe='')}", file_format=file_format
    )


def read_deliveries(
    spark: SparkSession, path: str, schema: str, *, file_format: str = "parquet"
) -> DataFrame:
    """Read an append-only output with its ``delivery`` column; empty before the first write."""
    return _read_folder(spark, path, f"{schema}, delivery string", file_format)


def save_table(
    rows: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` as a new full snapshot of the table at ``path`` and read it back."""
    folder = f"{path}/{_next_version(rows.sparkSession, path)}"
    _write_new(rows, folder, file_format, split_by)
    saved_df = _read_folder(rows.sparkSession, folder, rows.schema, file_format)
    return saved_df.select(*rows.columns) if split_by else saved_df


def load_table(
    spark: SparkSession, path: str, schema: Schema, *, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest version of a table written by ``save_table``."""
    versions = _list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table has been saved at {path}")
    return _read_folder(spark, f"{path}/{versions[-1]}", schema, file_format)


class PartitionedTable:
    """A versioned Parquet table that is updated by rewriting only the affected partitions.

    Each version contains the partitions rewritten by one delivery and has the delivery ID in its
    name. Some versions also contain a manifest of all partitions. Opening the table loads the
    latest manifest and lists only later versions; after that, the instance tracks its own writes.

    Attributes:
        deliveries: The IDs of the deliveries committed to the table, oldest first.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._path, self._schema = path, schema
        versions = _list_versions(spark, path)
        self._number = _parse_version_number(versions[-1]) if versions else 0
        self.deliveries = [unquote(version.partition("-")[2]) for version in versions]
        self._homes: dict[str, str] = {}
        for version in reversed(versions):
            if folders.exists(spark, manifest_path := f"{path}/{version}/{_MANIFEST}"):
                self._homes = (
                    json.loads(folders.read_text(spark, manifest_path)) | self._homes
                )
                break
            partitions = _list_partitions(spark, f"{path}/{version}")
            self._homes = dict.fromkeys(partitions, version) | self._homes

    @property
    def folders(self) -> dict[str, str]:
        """A mapping from each partition name to the directory of its latest version."""
        return {
            name: f"{self._path}/{version}/part={name}"
            for name, version in self._homes.items()
        }

    def read(
        self, spark: SparkSession, partitions: Collection[str | int] | None = None
    ) -> DataFrame:
        """Read the latest version of the given partitions, or of all partitions by default."""
        partition_paths = self.folders
        names = partition_paths if partitions is None else set(map(str, partitions))
        selected_paths = [
            partition_paths[name] for name in names if name in partition_paths
        ]
        if not selected_paths:
            return empty_dataframe(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*selected_paths)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition: Column,
        delivery_id: str,
        retired: Collection[str] = (),
    ) -> None:
        """Replace the partitions present in ``rows``, as in a dynamic partition overwrite.

        The ``retired`` partitions are dropped in the same commit, but their files are not deleted.
        """
        spark = rows.sparkSession
        version_number = self._number + 1
        version = f"v{version_number:010d}-{quote(delivery_id, safe='')}"
        staging_path = staging_folder(f"{self._path}/{version}")
        rows.withColumn("part", partition).write.partitionBy("part").parquet(
            staging_path
        )
        manifest = {
            name: location
            for name, location in self._homes.items()
            if name not in retired
        }
        manifest |= dict.fromkeys(_list_partitions(spark, staging_path), version)
        if retired or version_number % _VERSIONS_PER_MANIFEST == 0:
            folders.write_text(
                spark, f"{staging_path}/{_MANIFEST}", json.dumps(manifest)
            )
        folders.rename(spark, staging_path, f"{self._path}/{version}")
        self._number, self._homes = version_number, manifest
        self.deliveries.append(delivery_id)


def _list_partitions(spark: SparkSession, version_folder: str) -> list[str]:
    return [
        child.removeprefix("part=") for child in folders.children(spark, version_folder)
    ]


def _write_new(
    rows: DataFrame, folder: str, file_format: str, split_by: Sequence[str]
) -> None:
    staging_path = staging_folder(folder)
    rows.write.format(file_format).partitionBy(*split_by).save(staging_path)
    folders.rename(rows.sparkSession, staging_path, folder)


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in folders.children(spark, path) if re.match(r"v\d{10}\b", name)
    ]


def _next_version(spark: SparkSession, path: str) -> str:
    versions = _list_versions(spark, path)
    latest = _parse_version_number(versions[-1]) if versions else 0
    return f"v{latest + 1:010d}"


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0].removeprefix("v"))


def _read_folder(
    spark: SparkSession, folder: str, schema: Schema, file_format: str
) -> DataFrame:
    if not folders.children(spark, folder):
        return empty_dataframe(spark, schema)
    return spark.read.format(file_format).schema(schema).load(folder)
