"""Sample a corpus to target weights along several margins at once, using only Spark SQL.

Sampling by source would shift the language distribution, and vice versa. Iterative proportional
fitting (raking) finds one probability per cell (a combination of margin values) such that the
expected token counts meet the targets of every margin. Documents are aggregated to cells before
the first shuffle, so a hot source adds just one row. With high-cardinality sources such as web
hosts, the cells also stay distributed, no matter how many share a language or topic.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    try_divide,
    when,
    zeroifnull,
)

from slicemeter.llm.frames import (
    BROADCAST_ROWS,
    document_key,
    deterministic_uniform,
    temp_column_name,
)
from slicemeter.llm.texts import WORD_PATTERN
from slicemeter.session import materialize, staged

logger = logging.getLogger(__name__)

_SWEEPS_PER_JOB = 8

# Caps the raking factors so that cells with conflicting targets cannot overflow a double.
_FACTOR_LIMIT = 1e30

# Cells are raked in one task and broadcast if within ``BROADCAST_ROWS`` and this many key bytes.
_MAX_BROADCAST_NAME_BYTES = 16 << 20


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target distribution of its values.

    A value's weight is its entry in ``weights``, defaulting to its current token share raised to
    ``exponent``: 1 preserves the proportions and 0 makes them uniform. Weights are normalized to
    sum to 1 over the observed values. Values are compared as strings, and null is a distinct value.
    """

    value: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= number < math.inf for number in (self.exponent, *self.weights.values())
        ):
            raise ValueError("weights and the exponent must be finite and not negative")


def word_count() -> Column:
    """Count the words in ``text``, as a proxy when no token count is available."""
    return regexp_count(col("text").cast("string"), lit(WORD_PATTERN))


def topic_by_keywords(
    keywords: Mapping[str, Sequence[str]], default_topic: str
) -> Column:
    """Return the first topic with a case-sensitive keyword in ``text``, for unlabeled corpora."""
    topics = [
        when(col("text").contains(keyword), topic)
        for topic in keywords
        for keyword in keywords[topic]
    ]
    return coalesce(*topics, lit(default_topic))


def calibrate_mix(
    documents: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    tokens: Column | None = None,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
) -> DataFrame:
    """Return one row per ``cell`` with its ``tokens`` and document sampling ``probability``.

    The mix targets ``token_share`` of all tokens. Documents are never upsampled, so a value with
    too few tokens for its target is kept in full and the shortfall is redistributed within its
    margin. Sweeps continue until each margin's error is at most a ``tolerance`` share of the mix's
    tokens. If targets conflict, a warning is logged and the last margin gets the closest fit.

    ``tokens`` defaults to ``word_count``; null or negative counts are treated as 0. A cell without
    tokens has probability 0, and empty input produces no cells.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one margin, and a token_share above 0 and up to 1"
        )
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    cells = materialize(
        documents.groupBy(_cell_key(margins).alias("cell")).agg(
            F.sum(token_count).alias("tokens")
        ),
        "cells",
    )
    is_small = _is_broadcastable(cells)
    total_tokens = cells.agg(F.sum("tokens")).first()[0] or 1
    token_budget = token_share * total_tokens

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if is_small else df

    state = coalesce_if_small(cells).withColumn("factor", lit(float(token_share)))
    for number, margin in enumerate(margins):
        targets = _compute_margin_targets(
            coalesce_if_small(cells), number, margin, total_tokens, token_budget
        )
        state = state.join(
            targets, _margin_value(number).eqNullSafe(col("value")), "left"
        ).drop("value")

    for _ in range(0, max(max_sweeps, 1), _SWEEPS_PER_JOB):
        with ExitStack() as steps:
            with_total = (
                _with_total_single_partition
                if is_small
                else partial(_with_total_distributed, steps)
            )
            state = materialize(
                _run_raking_sweeps(coalesce_if_small(state), len(margins), with_total),
                "raking",
            )
        convergence_metrics = (
            zeroifnull(F.sum(name)) / token_budget for name in ("misplaced", "moved")
        )
        relative_error, relative_change = state.agg(*convergence_metrics).first()
        if min(relative_error, relative_change) <= tolerance:
            break
    if relative_error > tolerance:
        logger.warning(
            "the margins are not all met: %.2f%% of tokens are off",
            100 * relative_error,
        )
    return state.select("cell", "tokens", _sampling_probability().alias("probability"))


def sample_mix(
    documents: DataFrame, margins: Sequence[Margin], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample each document with its cell's probability, leaving all columns unchanged.

    Sampling hashes ``seed``, id and text, so it is deterministic and duplicate rows are kept or
    dropped together. Null ids and null or empty texts are sampled like any other. Documents whose
    cell is missing from ``cells`` are dropped.
    """
    key_col = temp_column_name()
    probability_col = temp_column_name()
    probabilities = cells.select(
        col("cell").alias(key_col), col("probability").alias(probability_col)
    )
    return (
        documents.withColumn(key_col, _cell_key(margins))
        .join(
            broadcast(probabilities) if _is_broadcastable(cells) else probabilities,
            key_col,
        )
        .filter(deterministic_uniform(lit(seed), document_key()) < col(probability_col))
        .drop(key_col, probability_col)
    )


def _cell_key(margins: Sequence[Margin]) -> Column:
    values = (col(m.value) if isinstance(m.value, str) else m.value for m in margins)
    return array(*(value.cast("string") for value in values))


def _margin_value(margin_index: int) -> Column:
    return col("cell")[margin_index]


def _is_broadcastable(cells: DataFrame) -> bool:
    key_bytes = F.sum(octet_length(concat_ws("", "cell")))
    row_count, size_bytes = cells.agg(count("*"), zeroifnull(key_bytes)).first()
    return row_count <= BROADCAST_ROWS and size_bytes <= _MAX_BROADCAST_NAME_BYTES


def _compute_margin_targets(
    cells: DataFrame,
    number: int,
    margin: Margin,
    total_tokens: int,
    token_budget: float,
) -> DataFrame:
    """Compute target tokens per ``value``: weight times a shared scale, capped at those available."""
    value_totals = (
        cells.filter(col("tokens") > 0)
        .groupBy(_margin_value(number).alias("value"))
        .agg(F.sum("tokens").alias("available"))
    )
    available = col("available")
    explicit_weights = [
        when(col("value") == v, float(weight)) for v, weight in margin.weights.items()
    ]
    weight = coalesce(
        *explicit_weights, F.pow(available / total_tokens, float(margin.exponent))
    )

    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = available <= weight * scale
        capped_count, capped_tokens, uncapped_weight = value_totals.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, available))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            target = least(available, weight * scale)
            return value_totals.select("value", target.alias(f"target_{number}"))
        scale = (token_budget - capped_tokens) / uncapped_weight
        prev_capped_count = capped_count


def _sampling_probability() -> Column:
    return when(col("tokens") > 0, least("factor", lit(1.0))).otherwise(0.0)


def _expected_tokens() -> Column:
    return col("tokens") * _sampling_probability()


def _with_total_single_partition(state: DataFrame, number: int) -> DataFrame:
    """Add ``total``, the expected tokens per margin value, to cells that fit in one partition."""
    return state.withColumn(
        "total",
        F.sum(_expected_tokens()).over(Window.partitionBy(_margin_value(number))),
    )


def _with_total_distributed(
    steps: ExitStack, state: DataFrame, number: int
) -> DataFrame:
    """Add ``total``, the expected tokens per margin value, to any number of cells.

    Totals are aggregated map-side, so no single task collects all the cells of a value. Both sides
    are materialized first because Spark's skew join handling requires plain inputs.
    """
    cells = steps.enter_context(staged(state))
    totals = cells.groupBy(_margin_value(number).alias("value")).agg(
        F.sum(_expected_tokens()).alias("total")
    )
    join_condition = _margin_value(number).eqNullSafe(col("value"))
    return cells.join(steps.enter_context(staged(totals)), join_condition).drop("value")


def _run_raking_sweeps(
    state: DataFrame,
    margin_count: int,
    with_total: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Run a batch of sweeps, adding the token change (``moved``) and residual (``misplaced``)."""
    ratios = [
        (number, try_divide(f"target_{number}", "total"))
        for number in range(margin_count)
    ]
    state = state.withColumns({"before": _expected_tokens(), "misplaced": lit(0.0)})
    for number, ratio in ratios * _SWEEPS_PER_JOB:
        factor = least(zeroifnull(col("factor") * ratio), lit(_FACTOR_LIMIT))
        state = with_total(state, number).withColumn("factor", factor).drop("total")
    for number, ratio in ratios:
        max_error = greatest("misplaced", F.abs(ratio - 1) * _expected_tokens())
        state = (
            with_total(state, number).withColumn("misplaced", max_error).drop("total")
        )
    return state.withColumn("moved", F.abs(_expected_tokens() - col("before")))
