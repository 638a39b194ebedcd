"""Tests for row routing and cache size when multiple streams run as a single query."""

from pyspark.sql.functions import col, create_map, lit

from slicemeter.streaming.runner import StreamRunner
from tests.builders import TAGS, collect_tuples

NUM_ROWS = 20_000


def get_cached_bytes(spark):
    return {
        rdd.id(): rdd.memSize() + rdd.diskSize()
        for rdd in spark._jsc.sc().getRDDStorageInfo()
    }


def test_each_stream_preserves_its_rows_and_repeated_tags_are_cached_compactly(
    spark, tmp_path
):
    source_path = str(tmp_path / "source")
    id_col = col("id")
    tag_cols = {name: lit(value) for name, value in TAGS.items()}
    source_df = spark.range(NUM_ROWS, numPartitions=1).withColumns(
        tag_cols | {"mean": id_col / 7}
    )
    source_df.write.parquet(source_path)
    already_cached = get_cached_bytes(spark)
    cache_sizes = []
    received = {}

    def split(df):
        return {
            "all": df,
            "few": df.filter(id_col < 3).select("event", (-id_col).alias("mean")),
            "nulls": df.filter(id_col < 2).select(
                lit(None).cast("string").alias("part")
            ),
            "nested": df.filter(id_col == 5).select(
                create_map("dnn", "mean").alias("metrics")
            ),
        }

    def make_handler(name):
        def handle_batch(batch_df, _delivery_id):
            received[name] = (batch_df.dtypes, batch_df.collect())
            cache_sizes.append(
                sum(
                    size
                    for rdd_id, size in get_cached_bytes(spark).items()
                    if rdd_id not in already_cached
                )
            )

        return handle_batch

    streams = split(spark.readStream.schema(source_df.schema).parquet(source_path))
    parts = ((df, make_handler(name)) for name, df in streams.items())
    StreamRunner(str(tmp_path / "checkpoint")).for_each_part(*parts).awaitTermination()

    assert received == {
        name: (df.dtypes, df.collect()) for name, df in split(source_df).items()
    }
    assert 0 < max(cache_sizes) < 30 * NUM_ROWS


def test_rows_are_routed_to_every_handler_with_matching_condition(spark, tmp_path):
    source_path = str(tmp_path / "source")
    id_col = col("id")
    received = {}
    spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "id int").write.parquet(
        source_path
    )

    def make_handler(name):
        return lambda batch_df, _delivery_id: received.update(
            {name: collect_tuples(batch_df, "*")}
        )

    conditions = {"low": id_col <= 2, "even": id_col % 2 == 0, "none": id_col > 3}
    routes = [(condition, make_handler(name)) for name, condition in conditions.items()]
    stream_df = spark.readStream.schema("id int").parquet(source_path)
    StreamRunner(str(tmp_path / "checkpoint")).for_each_part(
        (stream_df, routes)
    ).awaitTermination()

    assert received == {"low": [(1,), (2,), (2,)], "even": [(2,), (2,)]}
