"""Steps that run side by side."""

import time

import pytest

from ledgerline.session import at_once


def test_results_come_in_order(spark):
    def slow():
        time.sleep(0.2)
        return spark.range(3).count()

    assert at_once(spark, slow, lambda: spark.range(5).count()) == [3, 5]


def test_a_failure_is_raised_once_all_steps_have_ended(spark):
    ended = []

    def fails():
        raise ValueError("no such table")

    def slow():
        time.sleep(0.2)
        ended.append(spark.range(2).count())

    with pytest.raises(ValueError, match="no such table"):
        at_once(spark, fails, slow)
    assert ended == [2]


def test_steps_keep_the_job_settings_of_their_caller(spark):
    spark.sparkContext.setLocalProperty("ledgerline.test", "own")
    assert at_once(spark, lambda: spark.sparkContext.getLocalProperty("ledgerline.test")) == ["own"]
