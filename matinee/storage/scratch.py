"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of any executor and tells the optimiser its true
size, which decides whether it may be broadcast.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matinee.session import session_defaults
from matinee.storage.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="matinee-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _create_unique_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(
        spark,
        f"{_scope.get() or get_checkpoint_folder(spark)}/matinee-{uuid.uuid4().hex}",
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application exits."""
    folder = _create_unique_folder(spark)
    if _scope.get() is None:
        folder.delete_on_exit()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Required for long-running streams."""
    folder = _create_unique_folder(spark)
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.delete()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and return the stored copy."""
    return _write_and_read_back(create_scratch_folder(rows.sparkSession), rows)


def materialize_unless_file_scan(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is a plain file scan, where a copy would save no work."""
    is_scan = rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    return rows if is_scan else materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and clean up its scratch tables and shuffle files."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark), session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        return _write_and_read_back(folder, build_df())


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count, read from the Parquet footers."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context, without truncating its lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
