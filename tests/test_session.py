"""Tests for running Spark actions concurrently."""

import threading
import time

import pytest

from slicemeter.session import run_concurrently


def test_concurrent_actions_preserve_result_order_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def count_with_job_group(num_rows):
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, lambda: count_with_job_group(2), lambda: count_with_job_group(1)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(2, "nightly"), (1, "nightly")]
    assert run_concurrently(spark) == []


def test_error_is_raised_only_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))
        )
    assert completed
