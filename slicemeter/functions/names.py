"""Column expressions for tag and metric names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    sort_array,
)

from slicemeter.schemas import SERIES


def join_sorted_names(names: Column) -> Column:
    """Sort names by code point and join them with commas, returning '' if there are none."""
    return concat_ws(",", sort_array(names))


def tag_map(tags: Sequence[str] = SERIES) -> Column:
    """Build a map from tag column names to their string values."""
    return map_from_arrays(
        lit(list(tags)), array(*(col(t).cast("string") for t in tags))
    )


def series_label() -> Column:
    """Build a short display ``label``. Series that differ only by differentiator share a label."""
    return concat_ws("/", "snssai_sst", "dnn", "event").alias("label")
