"""Join multiple string columns against a single lookup table of any size.

Each column's entries are sized first. The smallest are broadcast until their combined size reaches the session's
limit: very small ones in one shared table, the rest in one table each. The remaining columns use a shuffle join
that salts hot keys, including null. All strategies return the same rows.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from flatworth.functions.sqltext import literal, quoted
from flatworth.operators.columns import select_columns, unique_column_name
from flatworth.operators.joins import broadcast_limit, find_hot_keys, join_salted

# Per-entry overhead in a hash table, excluding the category string.
ENTRY_OVERHEAD_BYTES = 112

# A shared table's full size counts against every join that probes it, so keep it small.
SHARED_BYTES = 4 * 1024**2


class Lookup:
    """A lookup table with one ``value`` per ``column_name``, non-null ``category`` and optional ``scope``."""

    def __init__(self, entries_df: DataFrame) -> None:
        self._entries = entries_df
        self._scope = "scope" if "scope" in entries_df.columns else None

    def attach(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str],
        key_col: str,
        scope_col: str | None = None,
    ) -> DataFrame:
        """Look up each input column and add its value as ``output_cols[column]``, or null if there is no match.

        No rows are added or dropped. ``key_col`` is a high-cardinality column used to derive salts. ``scope_col``
        is matched against the entries' scope using null-safe equality.
        """
        if (self._scope is None) != (scope_col is None):
            raise ValueError(
                "Name a scope column if and only if the entries have a scope."
            )
        broadcast_cols = {
            name: output_col
            for name, output_col in output_cols.items()
            if self.is_broadcast(name)
        }
        result_df = (
            self._join_broadcast(df, broadcast_cols, scope_col)
            if broadcast_cols
            else df
        )
        lookup_col = unique_column_name(result_df, "term")
        for name in (name for name in output_cols if name not in broadcast_cols):
            join_key = _lookup_key(literal(name), name, scope_col)
            side_df = self._side([name]).toDF(lookup_col, output_cols[name])
            hot_keys = find_hot_keys(df, [join_key])
            result_df = join_salted(
                result_df,
                side_df,
                [(join_key, col(lookup_col))],
                hot_keys,
                spread_by=[quoted(key_col)],
            ).drop(lookup_col)
        return select_columns(result_df, [*df.columns, *output_cols.values()])

    def is_broadcast(self, column: str) -> bool:
        """Return whether a column's entries fit within the broadcast limit."""
        return self._running_bytes.get(column, 0) <= self._limit

    @cached_property
    def _limit(self) -> int:
        return broadcast_limit(self._entries.sparkSession)

    @cached_property
    def _running_bytes(self) -> dict[str, int]:
        """The cumulative entry size in bytes per column, accumulated from smallest to largest."""
        total_bytes = expr(f"sum(octet_length(category) + {ENTRY_OVERHEAD_BYTES})")
        sizes = sorted(
            (size, name)
            for name, size in self._entries.groupBy("column_name")
            .agg(total_bytes)
            .collect()
        )
        return {
            name: cumulative
            for (_, name), cumulative in zip(
                sizes, accumulate(size for size, _ in sizes)
            )
        }

    def _join_broadcast(
        self, df: DataFrame, output_cols: Mapping[str, str], scope_col: str | None
    ) -> DataFrame:
        """Run the broadcast joins, packing each row into a struct so that no join copies it field by field."""
        shared_cols = [
            name
            for name in output_cols
            if self._running_bytes.get(name, 0) <= SHARED_BYTES
        ]
        shared_df = broadcast(self._side(shared_cols))
        packed_df = df.select(struct("*").alias("_row"))
        for name, output_col in output_cols.items():
            side_df = (
                shared_df if name in shared_cols else broadcast(self._side([name]))
            )
            condition = _lookup_key(literal(name), name, scope_col, "_row.") == col(
                "_term"
            )
            packed_df = packed_df.join(
                side_df.toDF("_term", output_col), condition, "left"
            ).drop("_term")
        return packed_df.select("_row.*", *map(quoted, output_cols.values()))

    def _side(self, columns: Sequence[str]) -> DataFrame:
        entries_df = self._entries.where(col("column_name").isin(columns))
        return entries_df.select(
            _lookup_key("column_name", "category", self._scope), "value"
        )


def _lookup_key(
    name_sql: str, column: str, scope_col: str | None, prefix: str = ""
) -> Column:
    """Build the composite join key for an entry. Using a struct makes the scope comparison null-safe."""
    scope_sql = f", {prefix}{quoted(scope_col)} AS scope" if scope_col else ""
    return expr(
        f"struct({name_sql} AS name, string({prefix}{quoted(column)}) AS category{scope_sql})"
    )
