"""Tests that processors sharing panes produce the same windows as when run individually."""

import random
import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from slicemeter.config import ProcessorGroup, ProcessorConfig
from slicemeter.operators.windows import flatten_windows
from slicemeter.plans.publish import closed_windows
from slicemeter.queries.inputs import read_records
from slicemeter.schemas import PROCESSOR
from tests.builders import record, write_table
from tests.comparison import assert_same_rows

CONFIGS = [
    ProcessorConfig(size=10, lateness=4),
    ProcessorConfig(size=25, slide=10, lateness=0, start_time=107),
    ProcessorConfig(size=21, slide=7, lateness=-3),
]
NOW = 1650


@pytest.fixture
def records(spark, tmp_path):
    """Return synthetic records, many of which arrive early or late."""
    rng, rows = random.Random(4), []
    for _ in range(4000):
        ts = rng.randrange(1700)
        metrics = {name: rng.uniform(0, 9) for name in "xy" if rng.random() < 0.7}
        arrival_ts = max(ts + rng.uniform(-5, 35), 0)
        rows.append(record(ts, metrics, arrival_ts, dnn=rng.choice("aaab")))
    write_table(tmp_path, "measurements", rows)
    return read_records(spark, str(tmp_path))


@pytest.mark.parametrize("count_late", [False, True])
def test_shared_panes_match_individual_processor_results(records, count_late):
    def compute_windows(*configs):
        return flatten_windows(
            closed_windows(records, ProcessorGroup(configs), NOW, count_late=count_late)
        )

    individual_dfs = (
        compute_windows(config).withColumn(PROCESSOR, lit(i))
        for i, config in enumerate(CONFIGS)
    )
    assert_same_rows(
        compute_windows(*CONFIGS).toArrow(),
        reduce(DataFrame.union, individual_dfs).toArrow(),
    )


def test_rows_are_exploded_per_processor_only_after_last_shuffle(records, capsys):
    closed_windows(records, ProcessorGroup(CONFIGS), NOW, count_late=False).explain()
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange"
    )
    explode_pattern = re.compile(
        rf"Generate explode.*\[{PROCESSOR}#\d+\]$", re.MULTILINE
    )
    assert explode_pattern.search(post_shuffle_plan) and not explode_pattern.search(
        pre_shuffle_plan
    )
