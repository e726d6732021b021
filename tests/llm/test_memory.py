import pytest

from feedsieve.llm.memory import release_unused_memory, run_jvm_command


def test_jvm_trims_native_heap_when_supported(spark):
    assert "JDK" in run_jvm_command(spark, "vmVersion")
    if (output := run_jvm_command(spark, "systemTrimNativeHeap")) is None:
        pytest.skip("This JVM cannot trim its native heap")
    assert output.startswith(("Trim native heap", "Not available"))


def test_unsupported_jvm_command_returns_none(spark):
    assert run_jvm_command(spark, "noSuchCommand") is None


def test_releasing_memory_preserves_live_broadcasts_and_dataframes(spark):
    broadcast_var = spark.sparkContext.broadcast([1, 2, 3])
    df = spark.range(10).repartition(2)
    release_unused_memory(spark)
    assert broadcast_var.value == [1, 2, 3] and df.count() == 10
