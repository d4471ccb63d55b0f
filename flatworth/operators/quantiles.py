"""Exact and approximate quantiles, and equal-frequency bins. Non-finite values are ignored.

Spark's ``median`` and ``percentile`` buffer every distinct value of a group in one task's memory, so
the exact functions here avoid them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, get, lit, spark_partition_id, struct

from flatworth.functions.numeric import finite, finite_or_null_sql
from flatworth.functions.sqltext import literal, quoted
from flatworth.operators.columns import melt
from flatworth.operators.selection import FAN_OUT, OrderStatistics
from flatworth.operators.sketches import sketch_columns
from flatworth.session import materialize

# 32 log-scale buckets per power of two, so outliers need no extra pass. No double is closer to 0 than 2 ** -1075.
_MAGNITUDE_BUCKET_SQL = (
    "if(value = 0, 0, bigint(signum(value)) * floor(32 * (log2(abs(value)) + 1075)))"
)

# A KLL sketch of this size has a rank error of at most 0.05% with 99% confidence. The documented bound is
# twice that, so the chance of exceeding it is negligible.
_SKETCH_SIZE = 6144


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    fan_out: int = FAN_OUT,
) -> dict[str, list[float]]:
    """Compute each column's quantiles, interpolated linearly at rank ``p * (n - 1)``; empty if it has no values."""
    if not columns:
        return {}

    def read_series(series_ids: list[int]) -> DataFrame:
        values_df = melt(
            df, (finite_or_null_sql(quoted(columns[i])) for i in series_ids)
        )
        ids_sql = ", ".join(map(str, series_ids))
        return values_df.where("value IS NOT NULL").selectExpr(
            f"array({ids_sql})[position] AS series", "value"
        )

    order_stats = OrderStatistics(
        read_series, range(len(columns)), expr(_MAGNITUDE_BUCKET_SQL), fan_out
    )
    sizes = map(order_stats.size, range(len(columns)))
    ranks = [[p * (size - 1) for p in probabilities] if size else [] for size in sizes]
    values_by_rank = order_stats.values_at(
        (series_id, round_fn(rank))
        for series_id, series_ranks in enumerate(ranks)
        for rank in series_ranks
        for round_fn in (math.floor, math.ceil)
    )

    def interpolate(series_id: int, rank: Fraction) -> float:
        lower = Fraction(values_by_rank[series_id, math.floor(rank)])
        upper = Fraction(values_by_rank[series_id, math.ceil(rank)])
        return float(lower + (upper - lower) * (rank - math.floor(rank)))

    return {
        name: [interpolate(i, rank) for rank in ranks[i]]
        for i, name in enumerate(columns)
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's median, averaging the middle two for an even count; None if it has no values."""
    quantiles = exact_quantiles(df, columns, [Fraction(1, 2)])
    return {name: next(iter(values), None) for name, values in quantiles.items()}


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute each column's exact counts and ``quantiles`` with at most 0.1% rank error, in a single scan.

    Probabilities 0 and 1 give the exact minimum and maximum. The quantiles are null for a column with no values.
    """
    sketches_df = sketch_columns(
        df,
        {name: finite_or_null_sql(quoted(name)) for name in columns},
        build=f"kll_sketch_agg_double({{}}, {_SKETCH_SIZE})",
        merge=f"kll_merge_agg_double({{}}, {_SKETCH_SIZE})",
    )
    probabilities_sql = ", ".join(literal(float(p)) for p in probabilities)
    return sketches_df.selectExpr(
        "column_name",
        "present_count",
        "row_count - present_count AS missing_count",
        f"if(present_count > 0, kll_sketch_get_quantile_double(sketch, array({probabilities_sql})), NULL) AS quantiles",
    )


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's median using ``approx_quantiles``."""
    return approx_quantiles(df, columns, [0.5]).selectExpr(
        "* EXCEPT (quantiles)", "quantiles[0] AS approx_median"
    )


def grouped_median(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute ``row_count``, ``mean`` and exact ``median`` per group, for any number and size of groups.

    Values are counted first and the counts are range-partitioned evenly, so a large group spans many
    tasks. Per-value cumulative counts are then computed only for partitions that contain a median rank.
    """
    values_df = df.select(
        struct(*by).alias("key"), finite(column).alias("value")
    ).dropna()
    counts_df = values_df.groupBy("key", "value").agg(F.count("*").alias("rows"))
    partitioned_df = materialize(
        counts_df.repartitionByRange("key", "value").withColumn(
            "part", spark_partition_id()
        )
    )

    group_window = Window.partitionBy("key")
    partition_totals_df = partitioned_df.groupBy("key", "part").agg(
        F.sum("rows").alias("part_rows"), expr("sum(value * rows) AS part_sum")
    )
    median_partitions_df = partition_totals_df.withColumns(
        {
            "row_count": F.sum("part_rows").over(group_window),
            "total": F.sum("part_sum").over(group_window),
            "part_start": F.sum("part_rows").over(group_window.orderBy("part"))
            - col("part_rows"),
        }
    ).where(_contains_median_rank_sql("part_start", "part_rows"))

    cumulative_count = F.sum("rows").over(
        Window.partitionBy("key", "part").orderBy("value")
    )
    return (
        partitioned_df.join(median_partitions_df, ["key", "part"])
        .withColumn("start", col("part_start") + cumulative_count - col("rows"))
        .where(_contains_median_rank_sql("start", "rows"))
        .groupBy("key", "row_count")
        .agg(expr("max(total) / row_count AS mean"), avg("value").alias("median"))
        .select("key.*", "row_count", "mean", "median")
    )


@dataclass(frozen=True)
class QuantileBins:
    """Right-closed bins with strictly increasing edges; the lowest edge belongs to bin 0."""

    edges: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str, num_bins: int = 10) -> "QuantileBins":
        """Compute exact equal-frequency edges. Duplicate edges are dropped, which can leave fewer bins."""
        edges = exact_quantiles(
            df, [column], [Fraction(k, num_bins) for k in range(num_bins + 1)]
        )[column]
        return cls(tuple(sorted(set(edges))))

    @classmethod
    def estimate(cls, df: DataFrame, column: str, num_bins: int = 10) -> "QuantileBins":
        """Compute exact outer edges and approximate inner edges in a single scan."""
        (row,) = approx_quantiles(
            df, [column], [k / num_bins for k in range(num_bins + 1)]
        ).collect()
        return cls(tuple(sorted(set(row.quantiles or ()))))

    @property
    def count(self) -> int:
        """The number of bins; 0 if the column was constant or empty."""
        return max(len(self.edges) - 1, 0)

    def nearest_bin(self, column: str) -> Column:
        """Return the bin index of each finite value, clamping out-of-range values to the first or last bin."""
        value_sql = quoted(column)
        increments_sql = "".join(
            f" + int({value_sql} > {literal(edge)})" for edge in self.edges[1:-1]
        )
        return expr(
            f"if({finite_or_null_sql(value_sql)} IS NULL, NULL, 0{increments_sql})"
        )

    def bin(self, column: str) -> Column:
        """Return ``nearest_bin``, or null for every row if there are no bins."""
        return self.nearest_bin(column) if self.count else lit(None).cast("int")

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``bin``, ``lower_edge`` and ``upper_edge``."""
        edges = expr(
            f"cast(array({', '.join(map(literal, self.edges))}) AS array<double>)"
        )
        return df.withColumn("bin", self.bin(column)).withColumns(
            {
                "lower_edge": get(edges, col("bin")),
                "upper_edge": get(edges, col("bin") + 1),
            }
        )


def _contains_median_rank_sql(start_col: str, count_col: str) -> str:
    return f"{start_col} <= row_count DIV 2 AND {start_col} + {count_col} > (row_count - 1) DIV 2"
