"""Column expressions for hashing texts and ranking keys against sorted range boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    get,
    lit,
    sha2,
    sort_array,
    substring,
    unhex,
    when,
)

from flatworth.llm.tasks import text_bytes


def digest(column: str = "text") -> Column:
    """Return the first 128 bits of a text's SHA-256, used to identify exact duplicates. Null is treated as empty."""
    return unhex(substring(sha2(text_bytes(column), 256), 1, 32))


def with_boundary_rank(
    df: DataFrame,
    output_col: str,
    key: Column,
    boundaries: DataFrame,
    n_boundaries: int,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``output_col``, the number of boundaries <= ``key`` (< if not ``inclusive``), using binary search.

    ``boundaries`` must have one column and ``n_boundaries`` rows, and be small enough to send to every task.
    """

    def advance_rank(rank: Column, step: Column) -> Column:
        boundary = get(output_col, rank + step - 1)
        return when(
            boundary <= key if inclusive else boundary < key, rank + step
        ).otherwise(rank)

    steps = [1 << bit for bit in reversed(range(max(n_boundaries.bit_length(), 1)))]
    sorted_bounds = boundaries.agg(
        sort_array(collect_list(boundaries.columns[0]))
    ).scalar()
    return df.withColumn(output_col, sorted_bounds).withColumn(
        output_col, aggregate(lit(steps), lit(0), advance_rank)
    )
