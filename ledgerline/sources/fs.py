"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any path the cluster can read (local, HDFS, object stores) and
only touch metadata: existence checks, listings, markers, small records and the
removal of a job's own intermediate folders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers find the old file, none or the new one."""
    fs, p = _fs_and_path(spark, path)
    _, part = _fs_and_path(spark, f"{path}.part")
    out = fs.create(part, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    fs.delete(p, False)
    if not fs.rename(part, p):
        raise OSError(f"could not write {path}")


def text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file; None if there is none."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")
