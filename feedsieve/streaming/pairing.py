"""Stream-stream join for rows that may arrive out of order and arbitrarily late."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

#: Maximum number of state keys that the children of one parent are distributed across.
NUM_BUCKETS = 4096


def join_streams(
    parent_df: DataFrame, child_df: DataFrame, *, key: str, child_id: str
) -> DataFrame:
    """Join each child row to its parent as soon as both have arrived.

    Both sides are buffered in keyed state without a watermark, so late rows are never dropped, and
    a batch looks up only its own keys however long the job has run. Children are salted into hash
    buckets, and the parent is replicated only to buckets that contain one of its children. This
    avoids partition skew for parents with many children and limits replication for those with few.

    Args:
        key: the join key, which identifies the parent on both sides.
        child_id: the column hashed for the salt; varies among the children of one parent.
    """
    salted_df = child_df.withColumn("_lane", pmod(xxhash64(child_id), lit(NUM_BUCKETS)))
    buckets_df = salted_df.select(key, "_lane").dropDuplicates()
    return salted_df.join(buckets_df.join(parent_df, key), [key, "_lane"]).drop("_lane")
