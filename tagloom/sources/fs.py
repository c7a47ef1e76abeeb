"""Small file-system operations through Hadoop's FileSystem API, so they work the same on
local disks, HDFS and object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def create_exclusive(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file holding ``text``; False when the file already exists.

    The text is written under another name, starting with ``_``, and the file is then renamed,
    so a job that stops on the way leaves no marker, and never an empty one.  Renaming does not
    replace a file; storage without atomic renames needs a single writer for each folder.
    """
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        return False
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(jpath), options)
    except Exception as exc:  # the JVM raises FileAlreadyExistsException on a lost race
        if "AlreadyExists" in str(exc):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``, but for those that start with ``_``; empty
    when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(jpath))
    return sorted(name for name in names if not name.startswith("_"))


def fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A digest of the paths with their total size and latest modification time, which
    changes whenever a file under them is added, removed or rewritten."""
    import hashlib

    parts = [extra]
    for path in paths:
        fs, jpath = _fs(spark, path)
        summary = fs.getContentSummary(jpath)
        latest = 0
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            latest = max(latest, files.next().getModificationTime())
        parts.append(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{latest}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:20]
