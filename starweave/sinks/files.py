"""Files on the cluster's file system, reached through Hadoop so that any supported store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a glob ``pattern``, in name order."""
    p, fs = _hadoop(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the current run created."""
    p, fs = _hadoop(spark, path)
    fs.delete(p, True)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new small file; an existing one is an error."""
    p, fs = _hadoop(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def move_file(spark: SparkSession, path: str, target: str) -> None:
    """Move a file to a new name, in one step on file systems that can rename."""
    p, fs = _hadoop(spark, path)
    to, _ = _hadoop(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"could not move {path} to {target}")
