"""The library preserves the caller's Spark session configuration."""

from contextlib import ExitStack

from feedsieve.session import default_settings

UNSET = "spark.sql.files.maxRecordsPerFile"
SET = "spark.sql.shuffle.partitions"


def test_default_stays_set_until_last_context_exits(spark):
    with ExitStack() as stack:
        with default_settings(spark, {UNSET: "5"}):
            stack.enter_context(default_settings(spark, {UNSET: "5"}))
        assert spark.conf.get(UNSET) == "5"
    assert spark.conf.get(UNSET, None) is None


def test_default_does_not_override_or_unset_explicit_setting(spark):
    original_value = spark.conf.get(SET)
    with default_settings(spark, {SET: "77"}):
        assert spark.conf.get(SET) == original_value
    assert spark.conf.get(SET) == original_value
