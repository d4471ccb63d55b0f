"""Reproducible sampling of SentencePiece segmentations for subword regularisation, with lossless decoding.

Each row's random numbers are derived from its key and the seed. Token ids are therefore stable across task retries,
partitionings and clusters, while a different seed gives a new segmentation for the next epoch. Encoding and
decoding each take a single pass without a shuffle; only the vocabulary is broadcast.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from flatworth.llm.piece_lattice import PieceVocabulary
from flatworth.llm.tasks import text_bytes, with_kernel_columns
from flatworth.llm.vocabularies import read_vocabulary


class PieceSampler:
    """Encodes and decodes with the SentencePiece model at ``model_path``, which must have byte fallback."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._vocabulary = spark.sparkContext.broadcast(
            PieceVocabulary(read_vocabulary(spark, model_path))
        )

    def encode(
        self,
        documents: DataFrame,
        alpha: float = 0.5,
        seed: int = 0,
        key_col: str = "doc_id",
    ) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text).

        With ``alpha`` 0, all segmentations are equally likely; larger values favour the most probable one. Null
        and empty texts produce no tokens. Null keys are treated like any other key.
        """
        if not 0 <= alpha < math.inf:
            raise ValueError("alpha must be finite and not negative.")
        row_seed = xxhash64(lit(seed).cast("bigint"), col(key_col).cast("string"))
        schema = "token_ids array<int>, n_tokens bigint, lossless boolean"
        return with_kernel_columns(
            documents,
            partial(_encode, self._vocabulary, alpha),
            schema,
            text_bytes(),
            row_seed,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a new ``decoded`` column.

        A null list decodes to null, an unknown or null id to the unknown-token placeholder, and invalid UTF-8
        to the replacement character.
        """
        return with_kernel_columns(
            encoded,
            partial(_decode_kernel, self._vocabulary),
            "decoded string",
            col("token_ids"),
        )


def _encode(
    vocabulary: Broadcast, alpha: float, texts: pa.Array, seeds: pa.Array
) -> dict:
    rows = texts.to_pylist()
    ids = vocabulary.value.sample(rows, seeds.to_numpy(), alpha)
    return {
        "token_ids": ids,
        "n_tokens": pc.list_value_length(ids).to_numpy().astype(np.int64),
        "lossless": [
            decoded == text for decoded, text in zip(vocabulary.value.decode(ids), rows)
        ],
    }


def _decode_kernel(vocabulary: Broadcast, ids: pa.Array) -> dict:
    decoded_rows = zip(vocabulary.value.decode(ids), ids.is_valid().to_pylist())
    return {
        "decoded": [
            text.decode(errors="replace") if is_valid else None
            for text, is_valid in decoded_rows
        ]
    }
