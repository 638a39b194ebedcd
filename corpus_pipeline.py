"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. The first
four return a subset of the input rows and preserve all columns, regardless of their names; the
last adds ``shard`` and ``slot``. All stages process texts without truncation and return an empty
DataFrame for empty input.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from slicemeter.llm import queries
from slicemeter.llm.decontamination import drop_contaminated
from slicemeter.llm.quality import fit_references, filter_by_quality
from slicemeter.llm.sharding import assign_shards
from slicemeter.llm.simhash import drop_near_duplicates
from slicemeter.session import build_session, work_folder
from slicemeter.sources import folders
from slicemeter.sources.store import write_once


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of prose in their language.

    Null and empty texts are dropped. Documents with no language only need to pass the length and
    repetition checks. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, fit_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group, sorting null IDs last.

    Null and empty texts form a single group. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item, in any order.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, topic and language weights.

    A null source or language is treated as a separate category. Duplicate rows are either all kept
    or all dropped.
    """
    return queries.sample_standard_mix(docs)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, overwriting any columns with those names.

    Identical texts, including null and empty ones, go to the same shard. Each duplicate row gets
    its own slot.
    """
    row_size = queries.stored_size()
    group_key = queries.text_digest()
    return assign_shards(docs, row_size, group_key, shard_count=queries.SHARD_COUNT)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Outputs are written atomically under ``folder``, which defaults to a new directory in the shared
    folder. Rerunning with the same folder resumes after the last completed stage, so the input
    tables must not change between runs. Raises ``ValueError`` if the folder was created for a
    different data directory.
    """
    folder = folder or work_folder(spark, "corpus")
    source_hash = hashlib.sha256(
        folders.qualified_uri(spark, str(sf_dir)).encode()
    ).hexdigest()
    if (
        folders.get_or_create_marker(spark, f"{folder}/_source", source_hash)
        != source_hash
    ):
        raise ValueError(f"{folder} holds the stages of another data folder")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folders.exists(spark, f"{folder}/{name}"):
            write_once(stage(spark, docs, sf_dir), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="gets a table per stage; name it again to resume"
    )
    args = parser.parse_args(argv)
    run(build_session("corpus-pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
