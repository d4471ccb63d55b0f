"""Locate and read tokenizer vocabulary files."""

import os

from pyspark.sql import SparkSession

from flatworth.sources import storage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of ``filename`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return f"{folder.rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from a driver-local path or any URI that Spark supports. Executors do not need a copy."""
    return storage.read_bytes(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    )
