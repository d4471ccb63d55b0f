"""Run a single corpus operator and write its full output. Inputs are catalog tables or Parquet paths."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from flatworth.llm import sanitisation
from flatworth.llm.decontamination import Contamination, find_contamination
from flatworth.llm.jaccard_join import JaccardJoin, Similarity
from flatworth.llm.quality_model import QualityModel
from flatworth.llm.quality_rules import apply_quality_rules
from flatworth.llm.sampled_pieces import PieceSampler
from flatworth.llm.sharding import Sharding, assign_shards, record_size, write_shards
from flatworth.llm.token_counts import BytePairTokenizer, count_tokens
from flatworth.llm.token_ledger import TokenLedger
from flatworth.llm.url_filter import apply_url_rules
from flatworth.llm.web_archive import WebArchive
from flatworth.session import build_session
from flatworth.sources.sinks import write_table
from flatworth.sources.tables import read_table


def shard(
    spark: SparkSession, documents: str, output: str, shards: int, key: str = "doc_id"
) -> None:
    """Write the documents, sorted by key, to shard directories of roughly equal byte size."""
    write_shards(
        assign_shards(
            read_table(spark, documents), [key], record_size(), Sharding(shards)
        ),
        output,
    )


def train_quality(
    spark: SparkSession, documents: str, labels: str, model: str, label: str = "quality"
) -> None:
    """Train the quality model on a binary (0/1) label column and save it."""
    labels_df = read_table(spark, labels).select("doc_id", col(label).alias("label"))
    QualityModel.fit(read_table(spark, documents), labels_df).save(spark, model)


def score_quality(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Score the documents with a saved quality model and write the result."""
    write_table(
        QualityModel.load(spark, model).score(read_table(spark, documents)), output
    )


def add_tokens(
    spark: SparkSession, documents: str, vocabulary: str, ledger: str, batch: str
) -> None:
    """Upsert document token counts into a token ledger, unless the batch is already committed."""
    token_counts = count_tokens(
        read_table(spark, documents), BytePairTokenizer.load(spark, vocabulary)
    )
    TokenLedger(spark, ledger).commit(batch, token_counts)


def retract_tokens(
    spark: SparkSession, documents: str, ledger: str, batch: str
) -> None:
    """Remove deleted documents from a token ledger, unless the batch is already committed."""
    TokenLedger(spark, ledger).commit(batch, deleted=read_table(spark, documents))


def report_tokens(spark: SparkSession, ledger: str, output: str) -> None:
    """Write a rollup of ledger totals by source, language and tokenizer, including subtotals."""
    write_table(TokenLedger(spark, ledger).rollup(), output)


def apply_rules(
    spark: SparkSession, documents: str, output: str, host: str = "source"
) -> None:
    """Apply the quality rules and write the documents with their cleaned text and verdict."""
    write_table(apply_quality_rules(read_table(spark, documents), host=host), output)


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Write one document per group of near-duplicates."""
    write_table(
        JaccardJoin(
            read_table(spark, documents), Similarity(words, threshold)
        ).deduplicated(),
        output,
    )


def filter_urls(spark: SparkSession, pages: str, rules: str, output: str) -> None:
    """Apply a table of URL rules (host, path, verdict) and write the pages with their verdicts."""
    write_table(
        apply_url_rules(read_table(spark, pages), read_table(spark, rules)), output
    )


def encode(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    alpha: float = 0.5,
    seed: int = 0,
) -> None:
    """Write the documents with token ids sampled from a SentencePiece model."""
    write_table(
        PieceSampler(spark, model).encode(read_table(spark, documents), alpha, seed),
        output,
    )


def decode(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Decode the documents' token ids to text and write the result."""
    write_table(PieceSampler(spark, model).decode(read_table(spark, documents)), output)


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str, window: int = 13
) -> None:
    """Write the documents with their matched benchmark passages and a contamination flag."""
    flagged = find_contamination(
        read_table(spark, documents),
        read_table(spark, benchmark),
        Contamination(window),
    )
    write_table(flagged, output)


def sanitise(
    spark: SparkSession,
    documents: str,
    output: str,
    protected: str = "",
    everywhere: bool = True,
) -> None:
    """Mask PII and the comma-separated protected phrases, and write the documents without the original text."""
    policy = sanitisation.DisclosurePolicy(
        protected=tuple(filter(None, protected.split(","))), everywhere=everywhere
    )
    masked = sanitisation.sanitise(read_table(spark, documents), policy)
    write_table(masked.withColumn("text", col("clean_text")).drop("clean_text"), output)


def archive(spark: SparkSession, pages: str, output: str) -> None:
    """Write the pages as WARC files with a capture index."""
    WebArchive.write(read_table(spark, pages), output)


def fetch(spark: SparkSession, archive: str, urls: str, output: str) -> None:
    """Look up a table of URLs in an archive and write all matching captures."""
    web_archive = WebArchive(spark, archive)
    write_table(
        web_archive.fetch(web_archive.captures(read_table(spark, urls))), output
    )


_COMMANDS: Sequence[Callable[..., None]] = (
    shard,
    train_quality,
    score_quality,
    add_tokens,
    retract_tokens,
    report_tokens,
    apply_rules,
    deduplicate,
    filter_urls,
    encode,
    decode,
    decontaminate,
    sanitise,
    archive,
    fetch,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand. Options are derived from its function signature."""
    parser = argparse.ArgumentParser(prog="flatworth.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            required = param.default is param.empty
            default_kwargs = (
                {}
                if required
                else {"default": param.default, "help": "default: %(default)s"}
            )
            is_flag = param.annotation is bool
            type_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if is_flag
                else {"type": param.annotation}
            )
            subparser.add_argument(
                f"--{param.name}", required=required, **type_kwargs, **default_kwargs
            )
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    command(build_session(f"flatworth.llm {command.__name__}"), **arguments)
