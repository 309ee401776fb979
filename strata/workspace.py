"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. A session without that setting may only run in
local mode, where a fresh temporary folder is used and registered as the
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's tables, without a trailing slash."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder every executor can reach before running jobs"
            )
        root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
        spark.conf.set(CHECKPOINT_KEY, root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder of this run, unique across runs."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small text file, used to record progress."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def mark_done(spark: SparkSession, table: str, labels: list[str]) -> None:
    """Record parts of a table as complete, after their data is written."""
    for label in labels:
        write_marker(spark, f"{table.rstrip('/')}/_done/{label}")


def done_labels(spark: SparkSession, table: str) -> list[str]:
    """The parts of a table recorded as complete, in ascending order."""
    return list_names(spark, f"{table.rstrip('/')}/_done")
