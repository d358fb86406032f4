"""Intermediate tables in the cluster's shared work folder.

``spark.checkpoint.dir`` names a folder that the driver and all executors
reach.  Whatever a job writes between two steps goes into new sub-folders of
it, never into a machine-local temporary folder, so an executor can be lost
at any time without losing the step.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be set: jobs that materialise tables write them there, and a
    machine-local temporary folder would not survive on a cluster.  On a
    classic session the same folder is also made the SparkContext's
    checkpoint folder when none is set, so ``DataFrame.checkpoint`` uses it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None under Spark Connect."""
    try:
        return spark.sparkContext
    except NotImplementedError:
        return None


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_work_dir(spark)}/cabtrail/{purpose}-{stamp}-{uuid.uuid4().hex[:12]}"


#: Folders written inside each ``temporary_tables`` block that is open, innermost last.
_written: list[list[str]] = []


def materialize(df: DataFrame, purpose: str, result: bool = False) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the shared work folder
    and return it read back.

    Used for small aggregates that a job needs in several branches: the trip
    table is then scanned once, every branch reads the written result, and
    the lineage is cut there (a lost executor recomputes nothing before it).
    A ``result`` outlives the ``temporary_tables`` block it is written in.
    """
    path = fresh_dir(df.sparkSession, purpose)
    open_blocks = _written[:-1] if result else _written
    if open_blocks:
        open_blocks[-1].append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what ``materialize`` writes inside the block when it ends.

    Whatever is needed afterwards must be written as a ``result``.
    """
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
