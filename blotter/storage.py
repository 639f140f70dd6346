"""Where jobs write, and small file-system checks on those places.

Outputs and lineage cuts go under the shared folder the cluster names in
`spark.checkpoint.dir`; this module never picks a machine-local folder.
File-system calls go through Hadoop's FileSystem API, so they work on any
store Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs write their outputs under it")
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh output folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/blotter/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def file_stamps(spark: SparkSession, paths: list[str]) -> tuple[tuple[str, int, int], ...]:
    """(path, bytes, time of change) of each file: different once it is rewritten."""
    stamps = []
    for path in sorted(paths):
        fs, jpath = _fs(spark, path)
        status = fs.getFileStatus(jpath)
        stamps.append((path, int(status.getLen()), int(status.getModificationTime())))
    return tuple(stamps)


def total_size(spark: SparkSession, paths: list[str], stop_above: int) -> int:
    """Bytes on disk of the given files, summed until the total passes
    `stop_above` (then that partial sum is returned)."""
    total = 0
    for path in paths:
        fs, jpath = _fs(spark, path)
        total += int(fs.getFileStatus(jpath).getLen())
        if total > stop_above:
            break
    return total


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file atomically enough for a single writer:
    written under a temporary name, then renamed into place."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        raise RuntimeError(f"could not publish marker {path}")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    jdst = jvm.org.apache.hadoop.fs.Path(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise RuntimeError(f"could not move {src} to {dst}")


def publish(spark: SparkSession, write, final_path: str) -> None:
    """Run `write(path)` into a staging folder, mark it complete once every
    write inside it returned, then move it to `final_path` in one rename, so readers see either nothing or
    the whole output. A stop before the rename leaves only staging behind,
    which readers never look at."""
    if exists(spark, final_path):
        raise RuntimeError(f"{final_path} exists already; outputs are published once")
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    write(staging)
    if not is_complete(spark, staging):
        write_marker(spark, f"{staging}/{SUCCESS_MARKER}")
    rename(spark, staging, final_path)
