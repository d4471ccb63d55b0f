"""Run vectorized kernels in Spark tasks, slicing Arrow batches to bound memory usage."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources
from itertools import pairwise
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatworth.llm.ragged import lengths_to_offsets
from flatworth.operators.columns import unique_column_name
from flatworth.session import new_run_dir
from flatworth.sources import storage

# A kernel takes one Arrow array per input and returns a mapping of output column names to arrays or lists.
Kernel = Callable[..., Mapping[str, Any]]

# Approximate size of a kernel's first input per call, in bytes or list elements. Rows are never split.
SLICE_SIZE = 1 << 20
_CHUNK_ROWS = 512

# Each batch sent to Python is copied several times off-heap, and the workers retain that memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the ``schema`` columns using ``kernel``, which returns one row per input row. Only ``inputs`` leave the JVM."""
    output_schema = StructType.fromDDL(schema)
    run_kernel = _make_sliced_runner(df.sparkSession, kernel, output_schema, slice_size)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                result.to_struct_array() for result in run_kernel(batch.flatten())
            )

    udf_col = arrow_udf(process_batches, output_schema)(struct(*_alias_inputs(inputs)))
    temp_name = unique_column_name(df, "computed")
    # Wrap the UDF in explode so it runs once; with a plain projection, predicate pushdown would duplicate the call.
    result_df = df.withColumn(temp_name, explode(array(udf_col)))
    return result_df.withColumns(
        {field: col(temp_name)[field] for field in output_schema.names}
    ).drop(temp_name)


def flat_map_batches(
    df: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    *inputs: Column,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to batches of ``inputs``, allowing any number of output rows."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    run_kernel = _make_sliced_runner(df.sparkSession, kernel, output_schema, slice_size)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from run_kernel(batch.columns)

    return df.select(*_alias_inputs(inputs)).mapInArrow(process_batches, output_schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator. Intended for tasks that read or write files."""
    output_schema = StructType.fromDDL(schema)
    prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(df.sparkSession, output_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _CHUNK_ROWS).columns
                    )
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(func(iter_rows(batches))):
            yield pa.RecordBatch.from_pydict(
                dict(zip(output_schema.names, zip(*chunk))), arrow_schema
            )

    return df.toDF(*(f"input{i}" for i in range(len(df.columns)))).mapInArrow(
        process_batches, output_schema
    )


def prepare_session(spark: SparkSession) -> None:
    """Prepare a session for Python tasks: limit the Arrow batch size unless already set, and ship this package."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_run_dir(spark, 'library')}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def _alias_inputs(inputs: Sequence[Column]) -> list[Column]:
    return [column.alias(f"input{i}") for i, column in enumerate(inputs)]


def _arrow_schema(spark: SparkSession, schema: StructType) -> pa.Schema:
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(schema, prefers_large_types=use_large_types)


def _iter_chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(
            len(value) if isinstance(value, (bytes, str)) else 64 for value in row
        )
        if size >= SLICE_SIZE:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _make_sliced_runner(
    spark: SparkSession, kernel: Kernel, output_schema: StructType, slice_size: int
) -> Callable[[Sequence[pa.Array]], Iterator[pa.RecordBatch]]:
    prepare_session(spark)
    arrow_schema = _arrow_schema(spark, output_schema)

    def run_kernel(columns: Sequence[pa.Array]) -> Iterator[pa.RecordBatch]:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        slice_ids = (
            lengths_to_offsets(length_fn(columns[0]).fill_null(0).to_numpy())[:-1]
            // slice_size
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
        ):
            yield pa.RecordBatch.from_pydict(
                dict(kernel(*(column[start:end] for column in columns))), arrow_schema
            )

    return run_kernel
