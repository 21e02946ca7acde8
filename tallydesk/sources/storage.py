"""Helpers for folder listings and small control files on any Hadoop-compatible file system."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    java_io = spark._jvm.java.io
    stream_reader = java_io.InputStreamReader(file_system.open(hadoop_path), "UTF-8")
    reader = java_io.BufferedReader(stream_reader)
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` raw bytes from the start of a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document to a single JSON file, overwriting any existing file."""
    file_system, hadoop_path = resolve_path(spark, path)
    content = json.dumps(document, indent=2) + "\n"
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read the JSON document at ``path``, or return None if it is missing or partially written."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
