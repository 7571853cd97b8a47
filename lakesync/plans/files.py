"""Small helpers over the Hadoop file system that Spark itself uses."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Folder name Spark gives the partition of null values.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions present in the written rows.

    ``insertInto`` takes the mode from the session, not from writer options,
    so the setting is switched for the block and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def partition_dirs(spark: SparkSession, path: str, column: str) -> dict:
    """``{partition value: folder}`` of the ``column=value`` folders directly under ``path``.

    Folder names are unescaped the way Spark escapes them; the default
    partition name stands for null.
    """
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            raw = name.split("=", 1)[1]
            found[None if raw == DEFAULT_PARTITION else unquote(raw)] = status.getPath().toString()
    return found


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a state row, a commit record, a schema), replacing it.

    The text is written beside the file and then renamed, so a crash leaves the old or the new one.
    """
    p, fs = _fs(spark, path)
    beside = p.suffix(f".{uuid.uuid4().hex}")
    out = fs.create(beside, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    options = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(p.toUri(), sc._jsc.hadoopConfiguration()).rename(beside, p, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))
