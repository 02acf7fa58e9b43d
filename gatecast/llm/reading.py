"""Read a corpus with enough partitions to parallelize text processing across cores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from gatecast.storage import files
from gatecast.storage.shared import materialize


def read_corpus(
    spark: SparkSession, path: str, min_task_bytes: int = 256 << 10
) -> DataFrame:
    """Read all rows of a Parquet table, repartitioning a single file that has too few splits.

    Spark cannot split a row group, so a file with only one would be tokenized or parsed by a
    single task. A file that would leave most cores idle is repartitioned and materialized once to
    shared storage, in partitions of roughly ``min_task_bytes`` or more. ``repartition`` alone is
    not enough: Spark pushes filters below it and repeats the shuffle on every pass. Directories
    and all other files are read in place.
    """
    df = spark.read.parquet(path)
    if not files.is_file(spark, path):
        return df
    filesystem, hadoop_path = files.resolve(spark, path)
    max_partitions_by_size = (
        filesystem.getFileStatus(hadoop_path).getLen() // min_task_bytes
    )
    num_partitions = min(spark.sparkContext.defaultParallelism, max_partitions_by_size)
    if num_partitions <= 2 or num_partitions <= 2 * count_non_empty_partitions(df):
        return df
    return materialize(df.repartition(num_partitions))


def count_non_empty_partitions(df: DataFrame) -> int:
    """Count the partitions that contain rows. For a Parquet scan, this reads only the footers."""
    return df.select(spark_partition_id()).distinct().count()
