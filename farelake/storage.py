"""Small file-system helpers over Hadoop's FileSystem API.

They work for any URI Spark can read (local, HDFS, object stores) and are
used only for metadata: existence checks, markers and listing folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_status(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(length, modification time in ms) of a file or folder, None if absent."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    st = fs.getFileStatus(p)
    return int(st.getLen()), int(st.getModificationTime())


def tree_status(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(relative path, length, modification time in ms) of every file at or below ``path``, in order."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    base, out, files = str(fs.makeQualified(p).toString()), [], fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        out.append((str(st.getPath().toString())[len(base):], int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an older one."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this library created earlier in the same call.

    Callers pass only folders they made themselves with ``new_dir``; never a
    path that came from an argument, a setting or the data.
    """
    if "/farelake/" not in path:
        raise ValueError("refusing to delete a folder not made by farelake")
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern."""
    fs, p = _path(spark, pattern)
    return [str(status.getPath().toString()) for status in fs.globStatus(p) or []]


def empty_files(spark: SparkSession, root: str, pattern: str) -> list[tuple[str, int, int]]:
    """Zero-byte files matching ``pattern`` under ``root``: (relative path, 0, mtime ms).

    One glob on the driver; used where a listing must show empty files that
    Spark's file sources skip.
    """
    fs, base = _path(spark, root)
    prefix = str(fs.makeQualified(base).toString()).rstrip("/") + "/"
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(prefix + pattern))
    out = []
    for st in found or []:
        if st.isFile() and st.getLen() == 0:
            full = str(st.getPath().toString())
            out.append((full[len(prefix):], 0, int(st.getModificationTime())))
    return out


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path``."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def workspace(spark: SparkSession) -> str:
    """The shared folder for lakes, checkpoints and scratch tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder), which a cluster points at shared storage, and otherwise the
    warehouse folder, where the session keeps its tables.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused folder name under the workspace."""
    return f"{workspace(spark)}/farelake/{prefix}-{uuid.uuid4().hex[:12]}"
