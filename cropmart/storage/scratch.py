"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cropmart.session import runs_locally
from cropmart.storage import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cropmart-"))
    return sc.getCheckpointDir()


def make_output_folder(spark: SparkSession, label: str) -> str:
    """Create a default output folder for a job with no output location. It is kept after the run."""
    return files.make_unique_folder(
        spark, get_checkpoint_root(spark), f"cropmart-{label}"
    )


def make_temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit."""
    if scope_folder := _scope.get():
        return files.make_unique_folder(spark, scope_folder, label)
    return files.make_unique_folder(
        spark, get_checkpoint_root(spark), f"cropmart-{label}", temporary=True
    )


def make_local_folder(spark: SparkSession, label: str) -> str:
    """Create a local temporary folder and return its path without a scheme, for tools that cannot open a URI.

    Uses the checkpoint folder if it is on the local file system, otherwise the system temporary directory.
    """
    if files.qualify_path(spark, get_checkpoint_root(spark)).startswith("file:"):
        folder = make_temporary_folder(spark, label)
    else:
        folder = files.make_unique_folder(
            spark, f"file:{tempfile.gettempdir()}", f"cropmart-{label}", temporary=True
        )
    return files.qualify_path(spark, folder).removeprefix("file:")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created in this context on exit, so they do not accumulate in a streaming job."""
    with files.short_lived_folder(
        spark, get_checkpoint_root(spark), "cropmart-batch"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, using the ``spark`` session if given.

    Unlike a cache, the table survives executor loss. Downstream steps also get accurate size statistics for join
    planning and benefit from column pruning.
    """
    spark = spark or df.sparkSession
    location = f"{make_temporary_folder(spark, label)}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
