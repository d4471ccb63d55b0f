"""A two-level index of captures: sorted lines in compressed blocks, and a sparse block index.

Each line holds a URL key and a JSON object that locates the record. Hosts are reversed in keys, so that a domain
and its subdomains sort together. Spark range-partitions and sorts the lines, and writes each partition as one file
of blocks with a block index footer. Only one metadata row per file is ever collected, so there is no size limit.

A lookup binary-searches the files, then their block indexes, then the lines in the matching blocks. It reads
only those byte ranges.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache, partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
)

from flatworth.llm.keys import with_boundary_rank
from flatworth.llm.member_files import MemberReader, MemberWriter
from flatworth.llm.tasks import map_partition_rows
from flatworth.sources.sinks import write_table

_FILES_SCHEMA = (
    "first_key string, last_key string, name string, offset bigint, length bigint"
)
# Sentinels that sort before and after every character a key can contain.
_BEFORE_ALL, _AFTER_ALL = " ", "\U0010ffff"


def url_key(url: Column) -> Column:
    """Return a URL's sort key: ``https://www.Example.org:443/a?z=1&b=2#top`` becomes ``org,example)/a?b=2&z=1``.

    A null URL is treated as an empty string.
    """
    cleaned = regexp_replace(
        lower(coalesce(url, lit(""))), r"[\x00-\x20\x{10FFFF}]", "%20"
    )
    part = partial(
        regexp_extract,
        cleaned,
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)/?([^?#]*)\??([^#]*)",
    )
    host = regexp_replace(part(1), r"^www[0-9]*\.|:[0-9]*$", "")
    port = regexp_extract(part(1), r"(?!:(?:80|443)$):[0-9]+$", 0)
    query = nullif(array_join(sort_array(split(part(3), "&")), "&"), lit(""))
    return concat_ws("?", concat(_reverse_host(host), port, lit(")/"), part(2)), query)


def exact_range(url: Column) -> Column:
    """Return the key range for an exact URL match."""
    return _build_key_ranges((url_key(url), _BEFORE_ALL))


def prefix_range(url: Column) -> Column:
    """Return the key range for all URLs on the same host with this URL's path as a prefix."""
    return _build_key_ranges((url_key(url), _AFTER_ALL))


def domain_range(url: Column) -> Column:
    """Return the key ranges for all URLs on this host or its subdomains, on any port."""
    host = regexp_extract(url_key(url), "^[^):]*", 0)
    return _build_key_ranges(
        *((concat(host, lit(delimiter)), _AFTER_ALL) for delimiter in "),:")
    )


class CaptureIndex:
    """A capture index stored in ``folder``, which must be a fully qualified path."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._blocks = f"{folder}/blocks"
        self._files = f"{folder}/files"

    def write(self, lines: DataFrame, block_lines: int) -> None:
        """Index a materialized table of ``key`` and single-line ``entry``. A hot key can span blocks and files."""
        sorted_df = lines.repartitionByRange("key", "entry").sortWithinPartitions(
            "key", "entry"
        )
        write_partition = partial(_write_blocks, self._blocks, block_lines)
        write_table(
            map_partition_rows(
                sorted_df.select("key", "entry"), write_partition, _FILES_SCHEMA
            ),
            self._files,
        )

    def search(self, requests_df: DataFrame) -> DataFrame:
        """Return the ``key`` and ``entry`` of the lines in each requested key range ``[low, high)``."""
        files_df = self._spark.read.schema(_FILES_SCHEMA).parquet(self._files)
        file_count = files_df.count()
        ranges_df = requests_df.select("low", "high").distinct()
        ranges_df = with_boundary_rank(
            ranges_df,
            "skipped",
            col("low"),
            files_df.select("last_key"),
            file_count,
            inclusive=False,
        )
        ranges_df = with_boundary_rank(
            ranges_df,
            "begun",
            col("high"),
            files_df.select("first_key"),
            file_count,
            inclusive=False,
        )
        sorted_files = files_df.agg(sort_array(collect_list(struct("*")))).scalar()
        overlapping_files = F.slice(
            sorted_files, col("skipped") + 1, expr("greatest(begun - skipped, 0)")
        )
        ranges_df = ranges_df.withColumn("touched", overlapping_files)
        scans_df = ranges_df.select("low", "high", inline("touched")).select(
            "name", "offset", "length", "low", "high"
        )
        sorted_df = scans_df.repartition("name").sortWithinPartitions("name", "low")
        return map_partition_rows(
            sorted_df, partial(_search_blocks, self._blocks), "key string, entry string"
        )


def _reverse_host(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ",")


def _build_key_ranges(*bounds: tuple[Column, str]) -> Column:
    return array(
        *(
            struct(low.alias("low"), concat(low, lit(suffix)).alias("high"))
            for low, suffix in bounds
        )
    )


def _write_blocks(
    folder: str, block_lines: int, lines: Iterator[tuple[str, str]]
) -> Iterator[tuple]:
    """Write a sorted partition to one file, and yield its key range, name, and block index offset and length."""
    writer, block_index = None, []
    while block := list(islice(lines, block_lines)):
        writer = writer or MemberWriter(folder, ".cdxj.gz", level=6)
        block_index.append(
            (
                block[0][0],
                *writer.append(
                    "".join(f"{key} {entry}\n" for key, entry in block).encode()
                ),
            )
        )
        last_key = block[-1][0]
    if writer:
        byte_range = writer.append(f"!directory {json.dumps(block_index)}\n".encode())
        yield block_index[0][0], last_key, writer.finish(), *byte_range


def _search_blocks(
    folder: str, visits: Iterator[tuple[str, int, int, str, str]]
) -> Iterator[tuple[str, str]]:
    """Yield the lines in each range. ``visits`` is in key order, so ranges share cached block indexes and blocks."""
    with closing(MemberReader(folder)) as reader:

        @lru_cache(maxsize=1)
        def read_block_index(name: str, offset: int, length: int) -> list[list]:
            return json.loads(reader.read(name, offset, length).partition(b" ")[2])

        @lru_cache(maxsize=2)
        def read_block(name: str, offset: int, length: int) -> list[list[str]]:
            return [
                line.split(" ", 1)
                for line in reader.read(name, offset, length).decode().split("\n")[:-1]
            ]

        for name, offset, length, low, high in visits:
            blocks = read_block_index(name, offset, length)
            # The range may start inside the last block whose first key is less than ``low``.
            for _, *byte_range in blocks[
                max(bisect_left(blocks, [low]) - 1, 0) : bisect_left(blocks, [high])
            ]:
                lines = read_block(name, *byte_range)
                yield from map(
                    tuple, lines[bisect_left(lines, [low]) : bisect_left(lines, [high])]
                )
