"""Helpers that use small tables to check whether Spark would split a skewed key at scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from gatecast.storage.shared import materialize


def session(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled and AQE skew thresholds of a few kilobytes."""
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return skew_session


def max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows output by one task. Each task writes its own file."""
    counts_by_file = materialize(df).groupBy(input_file_name()).count().collect()
    counts = [row["count"] for row in counts_by_file]
    return max(counts) / sum(counts)
