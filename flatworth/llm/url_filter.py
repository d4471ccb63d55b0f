"""URL allowlists and blocklists, applied with Bloom filter cascade lookups instead of a join.

Rules are keyed by ``host + path``. A URL's lookup keys combine its host suffixes with its path prefixes, limited to
the shapes (label count, path length) found in the rules. Two cascades are exact over the keys of all pages: one tests
whether a key is a rule, the other whether that rule blocks. Applying the rules then takes one pass with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    length,
    lit,
    regexp_extract,
    size,
    split,
    substring,
    transform,
    translate,
)

from flatworth.llm.bloom_cascade import (
    MAX_BYTES,
    MIN_LEVEL_BITS,
    BloomCascade,
    unpack_hash_pairs,
    key_hash,
)
from flatworth.llm.ragged import run_offsets
from flatworth.llm.tasks import with_kernel_columns
from flatworth.sources.sinks import stage_table

ALLOW, BLOCK = "allow", "block"

# Maximum DNS label count and path length of a rule. These bound the number of key shapes.
_MAX_LABELS, _MAX_PATH = 127, 2048
_SLICE_KEYS = 100_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z; empty without ``://``."""
    return _lower_case(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_BYTES,
    min_bits: int = MIN_LEVEL_BITS,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` (null and ``default`` if no rule matches).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's; a null path matches every path. The longest rule takes precedence, with ties going to the longer
    host. A rule listed as both allow and block blocks. Rules without a host or verdict are ignored. A null URL, or one
    without ``://``, has an empty host and path and matches no rule. ``max_bytes`` limits the size of each cascade.
    """
    valid_rules = _validate_rules(rules)
    shapes = sorted(
        valid_rules.select("labels", "path_length").distinct().collect(), reverse=True
    )
    parsed_df = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    keys = _lookup_keys(shapes)

    rule_cascade = BloomCascade.build(
        valid_rules, parsed_df.select(explode(keys).alias("key")), max_bytes, min_bits
    )
    block_cascade = BloomCascade.build(
        valid_rules.where("blocks"), valid_rules, max_bytes, min_bits
    )
    kernel = partial(
        _verdicts_kernel,
        pages.sparkSession.sparkContext.broadcast((rule_cascade, block_cascade)),
        default,
    )
    return with_kernel_columns(
        parsed_df,
        kernel,
        "rule string, verdict string",
        keys,
        transform(keys, key_hash),
        slice_size=_SLICE_KEYS,
    )


def _lower_case(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate the rules and return each one's ``key``, ``blocks`` flag, label count and path length."""
    host = _lower_case(col("host"))
    path = coalesce("path", lit(""))
    label_count = size(split(host, r"\."))
    is_well_formed = (
        col("verdict").isin(ALLOW, BLOCK) & ~host.contains("/") & path.rlike("^(/|$)")
    )
    normalized_df = rules.where("host <> '' AND verdict IS NOT NULL").select(
        concat(host, path).alias("key"),
        (col("verdict") == BLOCK).alias("blocks"),
        label_count.alias("labels"),
        length(path).alias("path_length"),
        (
            is_well_formed & (label_count <= _MAX_LABELS) & (length(path) <= _MAX_PATH)
        ).alias("sound"),
    )
    normalized_df = stage_table(normalized_df, "url-rules")
    if invalid_rule := normalized_df.where("NOT sound").first():
        raise ValueError(
            f"A rule needs a host name, a path from '/' and {ALLOW} or {BLOCK}, unlike {invalid_rule.key!r}."
        )
    return normalized_df


def _lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's lookup keys from its ``host`` and ``path`` columns, longest host suffix first."""

    def build_key(shape: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(suffix, substring("path", lit(1), shape[1]))

    shapes_col = from_json(
        lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )
    return transform(
        F.filter(shapes_col, lambda shape: shape[1] <= length("path")), build_key
    )


def _verdicts_kernel(
    cascades: Broadcast, default: str, keys: pa.Array, hashes: pa.Array
) -> dict:
    rule_cascade, block_cascade = cascades.value
    flat_keys = keys.flatten()
    flat_hashes = unpack_hash_pairs(hashes.flatten())
    page_indices = pc.list_parent_indices(keys).to_numpy()
    matches = np.flatnonzero(rule_cascade.contains(flat_hashes))
    matches = matches[
        np.lexsort(
            (-pc.utf8_length(flat_keys).to_numpy()[matches], page_indices[matches])
        )
    ]
    best_matches = matches[run_offsets(page_indices[matches])[:-1]]

    key_indices = np.full(len(keys), -1)
    verdicts = np.full(len(keys), default, object)
    key_indices[page_indices[best_matches]] = best_matches
    verdicts[page_indices[best_matches]] = np.where(
        block_cascade.contains(flat_hashes[:, best_matches]), BLOCK, ALLOW
    )
    return {
        "rule": flat_keys.take(pa.array(key_indices, mask=key_indices < 0)),
        "verdict": verdicts,
    }
