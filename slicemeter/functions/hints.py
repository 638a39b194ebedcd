"""Query optimization helpers that improve performance without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, explode_outer, xxhash64


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter and lambda
    that references it, but does not inline generator output.
    """
    return explode_outer(array(expr))


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prepend a ``key_hash`` column to the grouping keys, for collect or sketch aggregates.

    Spark sorts the input to these aggregates, which is fast when the first key alone determines
    the order. The first series tag has low cardinality.
    """
    return [xxhash64(*keys).alias("key_hash"), *keys]


def repartition_for_reuse(df: DataFrame, name: str, key: Column) -> DataFrame:
    """Repartition by ``key`` so that multiple branches of a query can reuse one shuffle.

    Spark reuses an exchange only if the child plans are identical. The observation called ``name``
    blocks per-branch predicate pushdown and column pruning, which would make them differ.
    """
    return df.repartition(key).observe(name, call_function("count", *df.columns))
