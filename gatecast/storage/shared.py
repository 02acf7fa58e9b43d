"""Working space in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gatecast.session import default_settings, is_local
from gatecast.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are no longer needed once a step has been materialized.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_workspace: ContextVar[list[str] | None] = ContextVar("workspace", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory. It must be configured unless the session is local."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="gatecast-")
    root = root.rstrip("/")
    if root.rpartition("://")[2] not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(root)
    return root


def resolve_output_dir(spark: SparkSession, chosen: str | None, name: str) -> str:
    """Return ``chosen`` if set, otherwise a unique path under the shared directory."""
    return chosen or f"{get_shared_root(spark)}/gatecast/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss.

    The caller may still read the files, so they are kept indefinitely unless in a ``workspace``.
    """
    get_shared_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (temp_dirs := _workspace.get()) is not None:
        checkpoint_dir = (
            checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
        )
        temp_dirs += [checkpoint_dir.get()] if checkpoint_dir.isDefined() else []
    return checkpointed_df


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which is smaller and supports column pruning."""
    return _store(rows, _workspace.get())


@contextmanager
def scratch(
    spark: SparkSession, rows_per_file: int | None = None
) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted on exit."""
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    with _cleanup_temp_dirs(spark) as temp_dirs:
        yield lambda rows: _store(rows, temp_dirs, **options)


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit each task to one input file within the block by raising the file open cost.

    Spark sizes partitions by bytes, and narrow rows compress so well that a task would otherwise
    get many millions of them.
    """
    return default_settings(spark, {"spark.sql.files.openCostInBytes": "1g"})


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory path under the shared directory, and delete it on exit."""
    with _cleanup_temp_dirs(spark) as temp_dirs:
        temp_dirs.append(resolve_output_dir(spark, None, "step"))
        yield temp_dirs[0]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread checkpointed or materialized within the block.

    Results must be written or collected inside the block.
    """
    with _cleanup_temp_dirs(spark) as temp_dirs:
        token = _workspace.set(temp_dirs)
        try:
            yield
        finally:
            _workspace.reset(token)


@contextmanager
def _cleanup_temp_dirs(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list for tracking this module's temporary directories, and delete them on exit."""
    temp_dirs: list[str] = []
    try:
        yield temp_dirs
    finally:
        for temp_dir in temp_dirs:
            fs, hadoop_path = files.resolve(spark, temp_dir)
            fs.delete(hadoop_path, True)


def _store(rows: DataFrame, made: list[str] | None, **options: int) -> DataFrame:
    spark = rows.sparkSession
    output_dir = resolve_output_dir(spark, None, "step")
    if made is not None:
        made.append(output_dir)
    with default_settings(spark, _STEP_SETTINGS):
        rows.write.options(**options).parquet(output_dir, compression="zstd")
    return spark.read.schema(rows.schema).parquet(output_dir)
