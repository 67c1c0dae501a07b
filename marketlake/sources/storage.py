"""Where jobs keep intermediate and staged data.

Staging and lineage cuts go under the shared folder the cluster names in
`spark.checkpoint.dir`. Only a local-mode session without that setting gets a fresh
temporary folder of its own (tests, laptops); a cluster session without it is an
error, since executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one up only in local mode."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set: point it at a folder every executor can reach "
            "(for example an object-store or HDFS path) before running staged jobs")
    root = tempfile.mkdtemp(prefix="marketlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str):
    """Write `df` to a new folder under the shared root and read it back.

    Cuts the lineage of an intermediate result that later steps use more than once,
    so it is computed once, and survives executor loss as a stored table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own(spark: SparkSession, *paths: str | None) -> None:
    """Delete staging folders this run created with `scratch_path`, once the data
    written from them is committed. Never pass a path that came from elsewhere."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        if path:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
