"""Broadcast and partitioning decisions based on size estimates. None triggers a Spark job."""

from pyspark.sql import DataFrame

_SMALL_FRAME_TASKS = 8
_SMALL_FRAME_BYTES = 32 * 1024 * 1024


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, derived from its file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the frame's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def repartition_if_small(frame: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a DataFrame too small for Spark to split, to parallelize costly per-row work.

    Uses hash partitioning on ``id_cols``, or round-robin if none are given. A larger DataFrame
    already has many partitions and is not shuffled.
    """
    if estimated_bytes(frame) < _SMALL_FRAME_BYTES:
        return frame.repartition(_SMALL_FRAME_TASKS, *id_cols)
    return frame
