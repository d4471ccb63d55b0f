"""Replay a stored table through a streaming job, to backfill its result or test checkpoint recovery.

All rows are replayed, in two splits. The stream stops after the first split and restarts from its
checkpoint for the second.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from flatworth.streaming.jobs import StreamJob, create_stream_reader

JobFactory = Callable[[DataFrame], StreamJob]

_LINE_END = "\r\n"


def replay_table(
    df: DataFrame,
    key: str,
    input_dir: str,
    build_job: JobFactory,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replay a table via ``input_dir`` and return the job's result. Rows are split by a hash of ``key``, not time."""

    def write_split(split_df: DataFrame) -> None:
        split_df.write.mode("append").parquet(input_dir)

    def open_stream() -> DataFrame:
        return create_stream_reader(
            df.sparkSession, df.schema, settings=settings
        ).parquet(input_dir)

    return _replay(df, xxhash64(key) < 0, write_split, open_stream, build_job)


def replay_files(
    lines_df: DataFrame, input_dir: str, build_job: JobFactory
) -> DataFrame:
    """Replay a table of ``file_name`` and ``line`` as text files, restarting the stream after the first file.

    Each file is written as a directory of part files, so a very large one is not written by a single task.
    """

    def write_split(split_df: DataFrame) -> None:
        split_df.select("file_name", "line").write.mode("append").partitionBy(
            "file_name"
        ).text(input_dir, lineSep=_LINE_END)

    def open_stream() -> DataFrame:
        stream_df = create_stream_reader(
            lines_df.sparkSession, "value string, file_name string"
        ).text(input_dir, lineSep=_LINE_END)
        return stream_df.selectExpr(
            "coalesce(file_name, '') AS file_name", "value AS line"
        )

    first_file = lines_df.agg(F.min("file_name")).first()[0]
    return _replay(
        lines_df,
        col("file_name").eqNullSafe(first_file),
        write_split,
        open_stream,
        build_job,
    )


def _replay(
    df: DataFrame,
    in_first_split: Column,
    write_split: Callable[[DataFrame], None],
    open_stream: Callable[[], DataFrame],
    build_job: JobFactory,
) -> DataFrame:
    write_split(df.where(in_first_split))
    job = build_job(open_stream())
    job.drain()
    write_split(df.where(~in_first_split))
    job.drain()
    return job.result()
