"""Count document tokens with a byte-level BPE vocabulary."""

import base64
import hashlib
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatworth.llm.tasks import text_bytes, with_kernel_columns
from flatworth.llm.vocabularies import read_vocabulary

# Standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoder's regex engine overflows its stack on an unbroken run of about a million characters. Texts above
# this limit are pre-split with the same pattern, which is slower but produces the same tokens.
SAFE_CHARS = 400_000
_WHOLE_TEXT = r"(?s).+"


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer backed by a rank file. ``version`` changes whenever the vocabulary or the pattern does."""

    version: str
    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairTokenizer":
        """Load a tokenizer from a file with one base64 token and its rank per line."""
        ranks = read_vocabulary(spark, path)
        name = path.rpartition("/")[2].partition(".")[0]
        return cls(
            f"{name}@{hashlib.sha256(ranks + pattern.encode()).hexdigest()[:8]}",
            ranks,
            pattern,
        )

    def count(self, text: str) -> int:
        """Count the tokens in a text of any length, without truncation."""
        if len(text) <= SAFE_CHARS:
            return len(self._for_texts.encode_ordinary(text))
        return sum(
            len(self._for_pieces.encode_ordinary(match[0]))
            for match in regex.finditer(self.pattern, text)
        )

    @cached_property
    def _for_texts(self) -> tiktoken.Encoding:
        return self._encoding(self.pattern)

    @cached_property
    def _for_pieces(self) -> tiktoken.Encoding:
        return self._encoding(_WHOLE_TEXT)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            self.version, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def count_tokens(documents: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add ``tokenizer`` (the version), ``n_tokens`` and ``n_bytes`` (UTF-8 length). Both counts are 0 for null text."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    counts_df = with_kernel_columns(
        documents,
        partial(_token_counts_kernel, tokenizer_bc),
        "n_tokens bigint, n_bytes bigint",
        text_bytes(),
    )
    return counts_df.withColumn("tokenizer", lit(tokenizer.version))


def _token_counts_kernel(tokenizer: Broadcast, texts: pa.Array) -> dict:
    raw_texts = texts.to_pylist()
    token_counts = [
        tokenizer.value.count(text.decode(errors="replace")) for text in raw_texts
    ]
    return {"n_tokens": token_counts, "n_bytes": list(map(len, raw_texts))}
