"""Many-to-one joins that handle large side tables and skewed join keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from flatworth.operators.columns import unique_column_name
from flatworth.session import get_shuffle_partitions, create_local_df
from flatworth.sources.sinks import stage_table

# Session config key for the maximum measured size of a broadcast side table.
BROADCAST_BYTES_SETTING = "spark.flatworth.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024**2

# Per-row overhead in a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 48

# A key with fewer rows than this is never worth salting.
MIN_HOT_KEY_ROWS = 100
# Salts hash to arbitrary partitions, so a hot key needs far more salt buckets than its row share suggests.
_SALTS_PER_SHARE = 64


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for a single join, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class SideTable:
    """A persisted lookup table with at most one row for each value of ``keys``."""

    frame: DataFrame
    keys: tuple[str, ...]
    may_broadcast: bool = True

    @classmethod
    def store(
        cls, df: DataFrame, *keys: str, may_broadcast: bool = True
    ) -> "SideTable":
        """Stage ``df`` in shared storage so it is computed once and can be sized before the join."""
        return cls(stage_table(df, "side"), keys, may_broadcast)

    @cached_property
    def size(self) -> int:
        """The estimated in-memory size in bytes, or 0 if the table is empty."""
        row_bytes = (
            _estimate_value_bytes(struct("*"), self.frame.schema) + ROW_OVERHEAD_BYTES
        )
        return self.frame.agg(F.sum(row_bytes)).first()[0] or 0

    def attach(
        self,
        df: DataFrame,
        output_col: str,
        on: Sequence[Column] = (),
        how: str = "left",
        census: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``output_col``, a struct of the matching row's non-key columns, or null if there is no match.

        ``on`` gives the join keys of ``df`` if they are not columns with the same names. Null keys never
        match, and ``how="inner"`` drops unmatched rows. Uses a broadcast join if the measured size allows
        and a salted shuffle join otherwise; the result is the same. Hot keys are detected in ``df``,
        or in ``census`` if given, which should have the same keys and be cheaper to scan.
        """
        aliases = [
            unique_column_name(df, f"{output_col}_key{i}")
            for i in range(len(self.keys))
        ]
        value_cols = [
            column for column in self.frame.columns if column not in self.keys
        ]
        side_df = self.frame.select(*self.keys, struct(*value_cols or self.keys)).toDF(
            *aliases, output_col
        )
        # Cast the join keys, since equal values of different types hash differently.
        key_types = (self.frame.schema[key].dataType for key in self.keys)
        join_keys = [
            key.try_cast(data_type)
            for key, data_type in zip(on or map(col, self.keys), key_types, strict=True)
        ]
        if self.may_broadcast and self.size <= broadcast_limit(df.sparkSession):
            conditions = [
                key == col(alias) for key, alias in zip(join_keys, aliases, strict=True)
            ]
            return df.join(broadcast(side_df), conditions, how).drop(*aliases)

        hot_keys = find_hot_keys(df if census is None else census, join_keys)
        # Project derived keys first to avoid shuffling all of their input columns.
        derived_keys = (
            {
                unique_column_name(df, f"{output_col}_own{i}"): key
                for i, key in enumerate(join_keys)
            }
            if on
            else {}
        )
        key_pairs = list(
            zip(
                map(col, derived_keys) if derived_keys else join_keys,
                map(col, aliases),
                strict=True,
            )
        )
        return join_salted(
            df.withColumns(derived_keys), side_df, key_pairs, hot_keys, how
        ).drop(*aliases, *derived_keys)


def join_salted(
    df: DataFrame,
    side_df: DataFrame,
    on: Sequence[tuple[Column, Column]],
    hot_keys: Mapping[int, int],
    how: str = "left",
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Run a shuffle equi-join on the key pairs, salting the ``hot_keys`` of ``df`` to spread them across tasks.

    A row's salt is a hash of ``spread_by`` and its input partition ID. This lets even identical rows get
    different salts, while a retried task still sends its rows to the same partitions.
    """
    left_hash, right_hash = (xxhash64(*keys) for keys in zip(*on, strict=True))
    conditions = [a == b for a, b in on]
    if not hot_keys:
        # The hint stops Spark from broadcasting the side table if it underestimates its size.
        return df.join(side_df.hint("merge"), conditions, how)

    hash_col, num_salts_col, salt_col, side_salt_col = (
        unique_column_name(df, name) for name in ("hot", "tasks", "salt", "side_salt")
    )
    hot_keys_df = broadcast(
        create_local_df(
            df.sparkSession, hot_keys.items(), f"{hash_col} bigint, {num_salts_col} int"
        )
    )
    num_salts = coalesce(num_salts_col, lit(1))
    left_df = df.join(hot_keys_df, left_hash == col(hash_col), "left").withColumn(
        salt_col, pmod(F.hash(spark_partition_id(), *spread_by), num_salts)
    )
    right_df = side_df.join(
        hot_keys_df, right_hash == col(hash_col), "left"
    ).withColumn(side_salt_col, explode(sequence(lit(0), num_salts - 1)))
    conditions.append(col(salt_col) == col(side_salt_col))
    return (
        left_df.drop(hash_col, num_salts_col)
        .join(right_df.drop(hash_col, num_salts_col).hint("merge"), conditions, how)
        .drop(salt_col, side_salt_col)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[Column]) -> dict[int, int]:
    """Return salt counts by key hash for keys with more rows than an average shuffle partition.

    The number of hot keys cannot exceed the number of shuffle partitions.
    """
    counts_df = df.groupBy(xxhash64(*keys).alias("key")).count()
    threshold = greatest(
        F.sum("count") / get_shuffle_partitions(df.sparkSession), lit(MIN_HOT_KEY_ROWS)
    )
    skew_df = counts_df.select(
        "key", (col("count") / counts_df.agg(threshold).scalar()).alias("shares")
    )
    return {
        row.key: math.ceil(row.shares * _SALTS_PER_SHARE)
        for row in skew_df.where("shares > 1").collect()
    }


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value).cast("bigint"), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(16).cast("bigint"),
        )
    if isinstance(data_type, ArrayType):
        overhead = lit(24).cast("bigint")
        return coalesce(
            aggregate(
                value,
                overhead,
                lambda acc, item: acc
                + _estimate_value_bytes(item, data_type.elementType),
            ),
            overhead,
        )
    return lit(8)
