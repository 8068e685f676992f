"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Stage tables written since the innermost open ``temporary_stages`` block began.
_written: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("written_stages", default=None)


def build_session(master: str | None = None, app_name: str = "adlift", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints a job writes.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a private temporary folder, which is then registered as
    the checkpoint folder so later jobs share it.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="adlift-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the work folder, named for its purpose.

    Nothing is created; the writers that use it create it.
    """
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def _write_stage(df: DataFrame, written: list[tuple[SparkSession, str]] | None) -> DataFrame:
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    if written is not None:
        written.append((spark, path))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Writes a DataFrame once as a Parquet table in the shared work folder and
    returns a DataFrame reading it, which cuts the lineage.

    Used where a stage feeds both an aggregate of itself and a join back to
    that aggregate, so that upstream decoding and parsing run only once; a
    lost executor then re-reads the table instead of recomputing. Unlike an
    RDD checkpoint, the write is a single job and the read-back is columnar,
    with column pruning and filter pushdown.

    The table stays until the ``temporary_stages`` block around the call ends,
    or for good where there is none.
    """
    return _write_stage(df, _written.get())


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Removes the stage tables that ``materialize`` writes within the block, when the block ends.

    For work that ends with its results written elsewhere: a DataFrame that still
    reads a stage table can't be used afterwards. It also works as a decorator.
    """
    written: list[tuple[SparkSession, str]] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for spark, path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize_alone(build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build()`` returns, materialized, without the stage tables it was built from."""
    around = _written.get()
    with temporary_stages():
        return _write_stage(build(), around)
