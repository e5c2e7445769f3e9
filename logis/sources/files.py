"""Small file-system operations through the session's Hadoop file system (works the same on
local disks, HDFS and object stores): existence checks, markers and atomically published
pointer files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def publish_pointer(spark: SparkSession, folder: str, target: str, name: str | None = None) -> str:
    """Record ``target`` as the current version of ``folder``.

    The pointer is written under a temporary name and renamed to a new, ordered name, so a
    reader sees either the previous pointer or the complete new one. Names are ordered by time
    unless ``name`` gives one.
    """
    import time

    name = name or f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    fs, tmp = _fs(spark, f"{folder.rstrip('/')}/_pointers/.{name}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(target.encode("utf-8")))
    out.close()
    _, final = _fs(spark, f"{folder.rstrip('/')}/_pointers/{name}")
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish pointer {final}")
    return target


def current_pointer(spark: SparkSession, folder: str) -> str | None:
    """The latest published target of ``folder``, or None."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/_pointers")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith("."))
    if not names:
        return None
    _, latest = _fs(spark, f"{folder.rstrip('/')}/_pointers/{names[-1]}")
    stream = fs.open(latest)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times), used
    to tell one version of an input from the next without reading it."""
    import hashlib

    digest = hashlib.sha1()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            digest.update(f"{path}:absent".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
    return digest.hexdigest()[:16]
