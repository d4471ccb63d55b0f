"""Write web pages to WARC files, deduplicated with revisit records, and read them back through a capture index.

Each task writes its own partition of pages, one gzip member per record, so a record can be fetched by byte range.
The index is built from the output of successful tasks, so orphaned files from a lost executor are never read.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, from_json, inline

from flatworth.llm import warc_records
from flatworth.llm.capture_index import CaptureIndex, exact_range, url_key
from flatworth.llm.keys import digest
from flatworth.llm.member_files import MemberReader, MemberWriter
from flatworth.llm.tasks import map_partition_rows, text_bytes
from flatworth.llm.warc_records import Capture, Record
from flatworth.operators.joins import SideTable
from flatworth.sources import storage
from flatworth.sources.sinks import stage_table

_LOCATION_TYPE = "struct<filename: string, offset: bigint, length: bigint>"
_ENTRY_SCHEMA = (
    f"page_id bigint, url string, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
)
_WRITTEN_SCHEMA = f"page_id bigint, url string, shared_payload binary, is_revisit boolean, record {_LOCATION_TYPE}"
_PAGE_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary"
# Records in the same byte range of this size within a file are fetched by one task, in offset order.
_SPAN_BYTES = 1 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """``date`` is the timestamp of every capture. Payloads under ``min_revisit_bytes`` are never deduplicated."""

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 0
    max_file_bytes: int = 1 << 30
    max_file_records: int = 200_000
    block_lines: int = 1000
    compression_level: int = 3


class WebArchive:
    """A WARC archive in ``folder``, which must be accessible to both Spark and PyArrow on every executor."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        folder = storage.qualify_path(spark, folder)
        self._records = f"{folder}/warc"
        self._index = CaptureIndex(spark, f"{folder}/index")

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        settings: ArchiveSettings = ArchiveSettings(),
    ) -> "WebArchive":
        """Write one record per row of ``page_id``, ``url`` and ``html``, replacing any existing archive.

        The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads, the one with
        the smallest id is written as the response and the others as revisits. Null ids sort last, and rows that tie
        for the smallest id are all responses. Other columns are not archived.
        """
        storage.archive_existing_output(pages.sparkSession, folder)
        archive = cls(pages.sparkSession, folder)
        payloads_df = pages.select(
            col("page_id").cast("bigint"), "url", text_bytes("html").alias("payload")
        )
        payloads_df = payloads_df.withColumn("digest", digest("payload"))

        by_digest = payloads_df.where(
            F.length("payload") >= settings.min_revisit_bytes
        ).groupBy("digest")
        first_page = expr(
            "min(struct(page_id IS NULL AS unnumbered, page_id, url)) AS first"
        )
        duplicates = SideTable.store(
            by_digest.agg(count("*").alias("pages"), first_page).where("pages > 1"),
            "digest",
        )
        to_write_df = duplicates.attach(payloads_df, "shared").selectExpr(
            "page_id",
            "url",
            "payload",
            "if(shared IS NULL, NULL, digest)",
            "shared.first.page_id",
            "shared.first.url",
        )
        written_df = stage_table(
            map_partition_rows(
                to_write_df,
                partial(_write, archive._records, settings),
                _WRITTEN_SCHEMA,
            ),
            "captures",
        )

        responses = written_df.where(
            "shared_payload IS NOT NULL AND NOT is_revisit"
        ).groupBy("shared_payload")
        original_locations = responses.agg(
            expr("min(struct(url, record)).record AS record")
        )
        originals = SideTable.store(original_locations, "shared_payload")
        entry = expr(
            "to_json(struct(page_id, url, record, if(is_revisit, response.record, NULL) AS original))"
        )
        index_df = originals.attach(written_df, "response").select(
            url_key(col("url")).alias("key"), entry.alias("entry")
        )
        archive._index.write(stage_table(index_df, "index-lines"), settings.block_lines)
        return archive

    def captures(
        self, urls: DataFrame, match: Callable[[Column], Column] = exact_range
    ) -> DataFrame:
        """Look up the index entries for each distinct key in the ``url`` column, without opening any WARC file.

        ``match`` is ``exact_range``, ``prefix_range`` or ``domain_range``; a capture is returned once for each
        distinct range that contains it. Each entry has ``key``, ``page_id``, ``url``, the location of its ``record``
        and, for a revisit, the location of its ``original``.
        """
        index_df = self._index.search(urls.select(inline(match(col("url")))))
        return index_df.select("key", inline(array(from_json("entry", _ENTRY_SCHEMA))))

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Fetch the records for the given index entries using byte-range reads.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id), the full ``payload``
        and its ``payload_digest``. Raises an error on a digest or revisit reference mismatch.
        """
        offset_bucket = floor(col("record.offset") / _SPAN_BYTES)
        sorted_df = captures.repartition(
            "record.filename", offset_bucket
        ).sortWithinPartitions("record")
        return map_partition_rows(
            sorted_df.select("url", "record", "original"),
            partial(_fetch_pages, self._records),
            _PAGE_SCHEMA,
        )


def _write(
    folder: str, settings: ArchiveSettings, pages: Iterator[tuple]
) -> Iterator[tuple]:
    writer, pending = None, []
    for page_id, url, payload, shared_digest, original_id, original_url in pages:
        capture = Capture(
            page_id, url, settings.date, warc_records.payload_digest(payload)
        )
        is_revisit = shared_digest is not None and page_id != original_id
        if is_revisit:
            original = Capture(
                original_id, original_url, settings.date, capture.payload_digest
            )
            record = warc_records.revisit_record(capture, payload, original)
        else:
            record = warc_records.response_record(capture, payload)
        writer = writer or MemberWriter(folder, ".warc.gz", settings.compression_level)
        pending.append((page_id, url, shared_digest, is_revisit, writer.append(record)))
        if (
            writer.size >= settings.max_file_bytes
            or len(pending) >= settings.max_file_records
        ):
            yield from _attach_locations(writer.finish(), pending)
            writer, pending = None, []
    if writer:
        yield from _attach_locations(writer.finish(), pending)


def _attach_locations(filename: str, records: list[tuple]) -> Iterator[tuple]:
    return ((*fields, (filename, *byte_range)) for *fields, byte_range in records)


def _fetch_pages(folder: str, captures: Iterator[tuple]) -> Iterator[tuple]:
    with closing(MemberReader(folder)) as reader:

        def read_record(filename: str, offset: int, length: int) -> tuple[Record, str]:
            record = Record.parse(reader.read(filename, offset, length))
            return record, warc_records.payload_digest(record.payload)

        read_original = lru_cache(maxsize=8)(read_record)
        for url, location, original_location in captures:
            record, actual_digest = read_record(**location)
            response, refers_to = record, None
            if record.headers["WARC-Type"] == warc_records.REVISIT:
                response, actual_digest = read_original(**original_location)
                refers_to = response.page_id
                if (
                    record.headers["WARC-Refers-To"]
                    != response.headers["WARC-Record-ID"]
                ):
                    raise ValueError(
                        f"The revisit at {location} does not refer to the record at {original_location}."
                    )
            if record.headers["WARC-Payload-Digest"] != f"sha1:{actual_digest}":
                raise ValueError(
                    f"The payload of the record at {location} does not match its digest."
                )
            yield record.page_id, url, record.headers[
                "WARC-Type"
            ], refers_to, actual_digest, response.payload
