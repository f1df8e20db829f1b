"""Session helpers: the settings the jobs expect and a shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins and partition counts at run time
# from real sizes; UTC keeps landing timestamps and sale dates comparable.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tillwise", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate data that the session names in ``spark.checkpoint.dir``.

    All executors must see it, so none is made up here: without one this raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


_made: list[str] = []


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared root; ``remove_run_dirs`` deletes what this process put there."""
    _made.append(f"{shared_root(spark)}/tillwise-runs/{label}-{uuid.uuid4().hex[:12]}")
    return _made[-1]


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Rows that a job reads more than once, written to the shared folder and read back."""
    folder = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def remove_run_dirs(spark: SparkSession, since: int = 0) -> None:
    """Delete the intermediate folders of this process, from the ``since``-th on.

    Call it once results that were read from them are written.
    """
    jvm = spark.sparkContext._jvm
    while len(_made) > since:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_dir_count() -> int:
    """How many intermediate folders exist now: a mark for ``remove_run_dirs``."""
    return len(_made)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts]) if "://" in root else os.path.join(root, *parts)
