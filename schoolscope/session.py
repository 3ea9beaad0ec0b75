"""Session settings and shared working folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC times, adaptive execution with skew
# splitting, and Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "schoolscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The master and the number of shuffle partitions stay as the cluster or
    ``spark-submit`` sets them unless they are given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def utc_timestamp(moment: dt.datetime) -> Column:
    """The moment as a literal; one without a time zone is in UTC, whatever zone the machine uses."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and work tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="schoolscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """The rows stored as a checkpoint, for jobs that write them and also return them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), *parts)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs with a Python step call this; it zips the package and adds it with
    ``addPyFile``, which is what ``--py-files`` does at submit time.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="schoolscope-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(path)
    _SHIPPED.add(id(sc))


def parallelism(spark: SparkSession) -> int:
    """Task slots worth filling: the larger of shuffle partitions and default parallelism."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def spread_by(df, *keys: str):
    """Hash-partition on ``keys`` into a fixed number of partitions.

    Used right before a keyed step (distinct, window) that is CPU-heavy:
    the step reuses this partitioning, and adaptive execution does not merge
    an explicit partition count into a few large tasks.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)


def spread(df):
    """Spread rows over the task slots before CPU-heavy per-row work, when the
    input has fewer partitions than slots (for example one large file).

    ``df`` must be a table scan with row-wise steps only: counting the
    partitions of a plan with a shuffle would run the shuffle."""
    n = parallelism(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= n else df.repartition(n)
