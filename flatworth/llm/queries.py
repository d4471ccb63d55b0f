"""Predefined queries over a directory with the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in ``sql/<name>.sql``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    sha2,
    size,
    sort_array,
)

from flatworth.llm import identifiers
from flatworth.llm.decontamination import find_contamination
from flatworth.llm.jaccard_join import JaccardJoin, Similarity
from flatworth.llm.quality_model import QualityModel
from flatworth.llm.quality_rules import apply_quality_rules
from flatworth.llm.sampled_pieces import PieceSampler
from flatworth.llm.sharding import Sharding, assign_shards, record_size
from flatworth.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from flatworth.llm.vocabularies import vocabulary_path
from flatworth.llm.web_archive import WebArchive
from flatworth.session import new_run_dir, create_local_df

SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def expected_sql(name: str) -> str:
    """Load the reference SQL statement for query ``name``. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards. Identical texts are adjacent."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    documents = read(spark, data_dir, "documents")
    records = documents.select(
        "doc_id", record_size().alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(
        records, ["text_crc32", "size", "doc_id"], col("size"), Sharding(SHARDS)
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the documents are marked ``held_out`` and excluded from training."""
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )
    documents = read(spark, data_dir, "documents")
    labels = (
        read(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    metadata = {"stated_length": floor(log2("n_chars"))}
    scored = QualityModel.fit(documents, labels, metadata).score(documents, metadata)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's structure counts, per-source boilerplate line count and quality filter flags."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(read(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and connected component (minimum id) at Jaccard 0.85."""
    return JaccardJoin(
        read(spark, data_dir, "documents"), Similarity(words=4, threshold=0.85)
    ).components()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampled SentencePiece ids, token count, and whether the ids decode to its text."""
    sampler = PieceSampler(spark, vocabulary_path(PIECE_MODEL, tokenizer_dir))
    return sampler.encode(read(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", "lossless", "token_ids"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in benchmark 13-grams, the matched items, and whether overlap reaches 5%."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, then look up each by URL in the capture index and read it back by byte range."""
    pages = read(spark, data_dir, "pages")
    archive = WebArchive.write(pages, new_run_dir(spark, "web-archive"))
    return archive.fetch(archive.captures(pages)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
