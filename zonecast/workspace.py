"""Where jobs keep their durable intermediate output.

Models, forecast tables, stream checkpoints and lineage cuts must live in a folder that
every executor and the Spark driver can reach. The cluster names that folder in
``spark.checkpoint.dir``; this module reads it from the session and never invents a
machine-local folder on a real cluster. Only a local-mode session without the setting
(unit tests, a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Base folder for durable job output, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors "
            "(HDFS, S3, a cluster file system) before running zonecast jobs"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="zonecast-")
        sc.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "checkpoints"))
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared folder, for output that later jobs look up."""
    return "/".join([shared_dir(spark), "zonecast", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path that no earlier run used, for one run's checkpoint or staging output."""
    return job_path(spark, *parts, uuid.uuid4().hex)


def new_version(base: str) -> str:
    """A fresh version folder below ``base`` (``v=<UTC time>-<id>``, sortable by time).
    Jobs write library-chosen output into a new version instead of overwriting an earlier
    run's folder; readers take the latest complete version."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/v={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, base: str, marker: str, before: str | None = None) -> str | None:
    """The newest ``v=...`` folder below ``base`` that holds ``marker`` (the part a
    writer saves last), or None. With ``before``, only names below ``v=<before>`` count. Uses
    file-system listing only."""
    jvm = spark.sparkContext._jvm
    jbase = jvm.org.apache.hadoop.fs.Path(base)
    fs = jbase.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jbase):
        return None
    versions = sorted(
        (st.getPath().getName() for st in fs.listStatus(jbase)
         if st.isDirectory() and st.getPath().getName().startswith("v=")
         and (before is None or st.getPath().getName() < f"v={before}")),
        reverse=True,
    )
    for name in versions:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/{marker}")):
            return f"{base}/{name}"
    return None


def fingerprint(*items: object) -> str:
    """Short stable key for a set of inputs and parameters, used to name saved models."""
    text = "|".join(str(i) for i in items)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def path_signature(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of a file or folder, from the file system's
    metadata (no data is read). Output derived from an input is keyed by this, so
    replaced input never meets stale derived output."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return "missing"
    summary = fs.getContentSummary(jpath)
    status = fs.getFileStatus(jpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Give a folder of this run's own output its final name below an existing one, so that its files
    appear there together. False if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(source)):
        return False
    fs.mkdirs(path(target).getParent())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"{source} could not be renamed to {target}")
    return True


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that retries and the
    many passes of model training do not replay a long window/join lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
