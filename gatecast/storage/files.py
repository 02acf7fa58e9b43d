"""File system operations missing from the DataFrame API, using Spark's Hadoop client."""

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Format the paths as `{a,b}` in the JVM: fetching them individually takes two Py4J calls each.
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    listing = "," + apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(listing.split(f",{fs.makeQualified(hadoop_path).toString()}/")[1:])


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
