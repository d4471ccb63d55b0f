"""Convert raw documents to token ids: filter, deduplicate, decontaminate, sanitise and encode.

Each stage takes the session, the previous stage's output, and the input table directory. Its result is written as
Parquet under ``spark.checkpoint.dir`` before the next stage reads it. All stages but the last preserve their input
columns. Null ids, texts and sources, duplicate rows and empty tables are handled as documented by the operators
in ``flatworth.llm``, and extra columns of any name pass through unchanged.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

With ``--stages FOLDER``, stage outputs are written there instead, so an interrupted run can be resumed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from flatworth.llm.decontamination import find_contamination
from flatworth.llm.jaccard_join import JaccardJoin
from flatworth.llm.quality_rules import apply_quality_rules
from flatworth.llm.queries import PIECE_MODEL, read
from flatworth.llm.sampled_pieces import PieceSampler
from flatworth.llm.sanitisation import sanitise
from flatworth.llm.vocabularies import vocabulary_path
from flatworth.session import build_session, new_run_dir
from flatworth.sources import storage
from flatworth.sources.sinks import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines, and drop documents that are short, repetitive or mostly boilerplate.

    Documents with null or empty text are also dropped.
    """
    return _unpack_cleaned_document(
        apply_quality_rules(_pack_document(docs, "text", "source")).where("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping one row per cluster (the smallest id)."""
    return JaccardJoin(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    contamination_df = find_contamination(
        _pack_document(docs, "text"), read(spark, sf_dir, "benchmark")
    )
    return contamination_df.where("NOT contaminated").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them. No document is dropped."""
    return _unpack_cleaned_document(sanitise(_pack_document(docs, "text")))


def encode_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless``, which is true if the ids decode to the original text."""
    return PieceSampler(spark, vocabulary_path(PIECE_MODEL, tokenizer_dir)).encode(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``.

    Completed stage outputs in ``stages_dir`` are reused if the input files are unchanged. A partially written
    stage is recomputed. Use a new directory after changing the code of any stage.
    """
    run_dir = (
        f"{stages_dir}/{_input_fingerprint(spark, sf_dir)}"
        if stages_dir
        else new_run_dir(spark, "pipeline")
    )
    docs = read(spark, sf_dir, "documents")
    can_reuse = True
    for name, stage in STAGES[:-1]:
        path = f"{run_dir}/{name}"
        can_reuse = can_reuse and storage.is_write_complete(spark, path)
        docs = (
            spark.read.parquet(path)
            if can_reuse
            else write_table(stage(spark, docs, sf_dir), path)
        )
    return STAGES[-1][1](spark, docs, sf_dir)


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Fingerprint the input files by path, size and modification time, without reading their contents."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return f"input-{files_df.selectExpr('hex(bit_xor(xxhash64(path, length, modificationTime)))').first()[0]}"


def _pack_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest the full row in a ``document`` struct, so operator output cannot overwrite it."""
    return docs.select(struct("*").alias("document"), *input_cols)


def _unpack_cleaned_document(df: DataFrame) -> DataFrame:
    """Flatten ``document``, replacing its text with ``clean_text`` and updating ``n_chars`` if the text changed."""
    field_types = {
        field.name: field.dataType for field in df.schema["document"].dataType
    }
    document = col("document").withField("text", col("clean_text"))
    if "n_chars" in field_types:
        length = when(
            col("clean_text") != col("text"),
            F.length("clean_text").cast(field_types["n_chars"]),
        )
        document = document.withField(
            "n_chars", length.otherwise(col("document.n_chars"))
        )
    return df.select(document.alias("document")).select("document.*")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the encoded documents")
    parser.add_argument(
        "--stages", help="shared folder that keeps finished stages for a restart"
    )
    args = parser.parse_args()
    write_table(
        run(build_session("corpus-pipeline"), args.tables, args.stages), args.output
    )


if __name__ == "__main__":
    main()
