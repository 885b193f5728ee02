"""Session settings and the shared working folder.

Jobs that must cut lineage or keep progress (checkpoints, streaming state,
written model tables) use the folder that the cluster names in
``spark.checkpoint.dir``.  Only a purely local session may go without the
setting: it then works in a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings the plans rely on: adaptive execution re-plans joins at run time
# (broadcast only when the measured side is small, split skewed partitions),
# and timestamps are read and compared in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_or_create_session(master: str | None = None, app_name: str = "examstat",
                          conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local session without the setting gets a fresh temporary folder.  On a
    cluster that would scatter tables over the executors' own disks, so there
    the missing setting is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: name a folder that every executor "
                    "can reach (for example on the cluster's shared file system)")
            named = tempfile.mkdtemp(prefix="examstat-")
        context.setCheckpointDir(named)
        root = context.getCheckpointDir()
    return root.rstrip("/")


def in_parallel(jobs: Iterable[Callable[[], T]], at_once: int = 8) -> list[T]:
    """Results of independent Spark jobs that run side by side, in order.

    Many small jobs, such as the writes of dimension tables, leave most of a
    cluster idle one after another.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda job: job(), jobs))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def work_dir(spark: SparkSession, purpose: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for ``purpose``.

    ``fresh`` gives a new folder per call, so concurrent or repeated runs never
    share state; pass ``False`` for a stable location (restartable jobs).
    """
    base = f"{checkpoint_root(spark)}/examstat/{purpose}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


# Folder of each table that materialize() wrote in this process.
_folders: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def materialize(df, purpose: str):
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint root
    and return the table read back.

    This cuts the lineage like ``checkpoint()``, in one job: a reliable RDD
    checkpoint computes its input twice unless it is also cached.  The folder
    is removed by :func:`discard`, or when the session's JVM ends, because lazy
    results may read it until then.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables) -> None:
    """Remove tables that :func:`materialize` wrote; nothing may read them any more."""
    for table in tables:
        path = _folders.pop(table, None)
        if path is not None:
            spark = table.sparkSession
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
