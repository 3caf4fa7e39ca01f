"""Small metadata files on the cluster's file system.

Snapshot logs and model pointers are tiny JSON files written through Hadoop's
``FileSystem`` API, so they work on any store Spark reads (local, HDFS, object
stores).  :func:`create_exclusive` fails when the file exists, which makes a
commit a single atomic step on stores with atomic create.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class AlreadyExists(RuntimeError):
    """The metadata file exists already: another run committed first."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create_exclusive(spark: SparkSession, path: str, payload: dict) -> None:
    """Write ``payload`` as JSON to a new file; raise :class:`AlreadyExists` if it exists."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise AlreadyExists(path)
    data = bytearray(json.dumps(payload, sort_keys=True).encode("utf-8"))
    try:
        out = fs.create(p, False)
    except Exception as exc:  # the JVM raises FileAlreadyExistsException through py4j
        if "FileAlreadyExists" in str(exc) or fs.exists(p):
            raise AlreadyExists(path) from exc
        raise
    try:
        out.write(data)
    finally:
        out.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder; callers pass only what they made themselves in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
