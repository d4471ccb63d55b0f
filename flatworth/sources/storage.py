"""File utilities for any file system that Spark supports. None of them deletes data."""

import json
import uuid
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

SUPERSEDED_DIR = "_superseded"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def archive_existing_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` into a sibling ``_superseded`` directory.

    Spark's readers skip that directory, and a wrong output path never causes data loss.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    archive_dir = f"{hadoop_path.getParent().toString()}/{SUPERSEDED_DIR}/{timestamp}-{uuid.uuid4().hex[:8]}"
    _, archive_path = _resolve_path(spark, f"{archive_dir}/{hadoop_path.getName()}")
    if not (
        file_system.mkdirs(archive_path.getParent())
        and file_system.rename(hadoop_path, archive_path)
    ):
        raise OSError(f"Could not move the older output at {path} to {archive_dir}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    return _resolve_path(spark, path)[1].toString()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, replace: bool = True
) -> None:
    """Write a small file to a temporary path and rename it once complete.

    An existing file is archived. With ``replace=False``, ``FileExistsError`` is raised instead.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if replace:
        archive_existing_output(spark, path)
    elif file_system.exists(hadoop_path):
        raise FileExistsError(path)
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}.")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, replace: bool = True
) -> None:
    """Write a small JSON document using ``write_bytes``."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode(), replace)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
