"""Assemble nullable feature columns into the null-free vectors that Spark ML tree models require."""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.numeric import finite_or_null_sql
from flatworth.functions.sqltext import literal, quoted
from flatworth.models.settings import partitions_for
from flatworth.operators.category_encoding import categorical_columns
from flatworth.operators.columns import melt
from flatworth.session import materialize, run_concurrently, configure_codegen_limit

FEATURES = "_features"
PACKED = "_packed"

_NULL_CODE = -1


def pack_features(features: Sequence[str]) -> Column:
    """Pack the features into one array column, with NaN and infinities as null.

    A single array is much cheaper to shuffle than one column per feature.
    """
    return F.expr(
        f"array({', '.join(finite_or_null_sql(quoted(name)) for name in features)})"
    ).alias(PACKED)


class FeatureSlot(NamedTuple):
    """A feature vector element: its name, SQL expression over the packed array, and number of categories."""

    name: str
    sql: str
    categories: int = 0


@dataclass(frozen=True)
class FeatureLayout:
    """Feature order and missing-value handling for the feature vector.

    Missing numeric values are imputed with the training mean from ``fills``. Columns in ``flagged`` had missing
    values in training and get an extra missing-indicator slot. Numeric columns that were entirely null are omitted.

    Categorical columns keep every code seen in training, with -1 for null. Each list in ``categories`` starts with
    the most frequent code, which is also the fallback for unseen codes.
    """

    names: Sequence[str]
    fills: Mapping[str, float]
    flagged: Sequence[str]
    categories: Mapping[str, Sequence[int]]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], categorical: Collection[str] = ()
    ) -> "FeatureLayout":
        """Fit the layout on a DataFrame whose packed array holds the features in ``names``."""
        exprs = {name: f"{PACKED}[{index}]" for index, name in enumerate(names)}
        code_exprs = {name: exprs.pop(name) for name in names if name in categorical}
        agg_exprs = (
            f"array({', '.join(f'{agg}({expr})' for expr in exprs.values())})"
            for agg in ("count", "sum")
        )
        (num_rows, counts, sums), categories = run_concurrently(
            df.sparkSession,
            df.selectExpr("count(*)", *agg_exprs).first,
            lambda: _codes_by_frequency(df, code_exprs),
        )
        if not num_rows or not names:
            raise ValueError("There are no rows or no features to fit a model on.")
        fills = {
            name: _round_mean(total / count)
            for name, count, total in zip(exprs, counts, sums)
            if count
        }
        return cls(
            list(names),
            fills,
            [name for name, count in zip(exprs, counts) if 0 < count < num_rows],
            categories,
        )

    @property
    def slots(self) -> list[FeatureSlot]:
        """The vector's slots, falling back to a single constant because Spark requires at least one."""
        feature_slots = (
            self._slots_of(name, f"{PACKED}[{index}]")
            for index, name in enumerate(self.names)
        )
        return [slot for slots in feature_slots for slot in slots] or [
            FeatureSlot("constant", "0D")
        ]

    def vector(self, name: str = FEATURES) -> Column:
        """Build the vector column from the packed array, with feature names and category counts as ML metadata."""
        slots, attributes = self.slots, {}
        for index, slot in enumerate(slots):
            attr_type, extra = (
                ("nominal", {"num_vals": slot.categories})
                if slot.categories > 1
                else ("numeric", {})
            )
            attributes.setdefault(attr_type, []).append(
                {"idx": index, "name": slot.name, **extra}
            )
        values = F.expr(f"array({', '.join(slot.sql for slot in slots)})")
        return array_to_vector(values).alias(
            name, metadata={"ml_attr": {"attrs": attributes, "num_attrs": len(slots)}}
        )

    def report(self) -> dict[str, object]:
        """Summarize how the features are imputed and encoded."""
        return {
            "numeric": len(self.fills),
            "with_gap_flag": len(self.flagged),
            "categories": {name: len(codes) for name, codes in self.categories.items()},
            "without_any_value": [
                name
                for name in self.names
                if name not in (*self.fills, *self.categories)
            ],
        }

    def _slots_of(self, name: str, expr: str) -> Iterator[FeatureSlot]:
        if name in self.fills:
            yield FeatureSlot(name, f"coalesce({expr}, {literal(self.fills[name])})")
        if name in self.flagged:
            yield FeatureSlot(f"{name}_is_gap", f"double({expr} IS NULL)", 2)
        if name in self.categories:
            index_by_code = {
                code: index for index, code in enumerate(self.categories[name])
            }
            lookup = [
                index_by_code.get(code, 0)
                for code in range(_NULL_CODE, max(index_by_code) + 1)
            ]
            index_sql = f"get(from_json('{lookup}', 'array<double>'), coalesce(int({expr}) + 1, 0))"
            yield FeatureSlot(name, f"coalesce({index_sql}, 0)", len(index_by_code))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with packed features, materialized once and reused across models and folds.

    ``rows`` is hash-partitioned by key into partitions of bounded size, sorted within each, and written to shared
    storage. Boosting samples rows and matches them to residuals by position, so this makes a fit independent of the
    cluster and the input's storage layout, and ensures that a lost partition is recovered in the same order.
    ``stored_rows`` is the total row count of those partitions, regardless of any ``where`` filter.
    """

    rows: DataFrame
    features: Sequence[str]
    categorical: Sequence[str]
    label: str
    key: str
    partitions: int
    stored_rows: int

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        key: str,
        partitions: int,
        extra_cols: Sequence[str] = (),
    ) -> "TrainingSet":
        """Materialize the key, label, ``extra_cols`` and packed features in at least ``partitions`` partitions.

        The label must be finite.
        """
        configure_codegen_limit(df.sparkSession)
        num_rows = df.count()
        partitions = partitions_for(num_rows, partitions)
        packed_df = df.select(
            *map(quoted, dict.fromkeys([key, *extra_cols, label])),
            pack_features(features),
        )
        # Include the label to reduce skew from null or duplicate keys.
        sort_keys = [quoted(key), quoted(label)]
        sorted_df = materialize(
            packed_df.repartition(partitions, *sort_keys).sortWithinPartitions(
                *sort_keys, PACKED
            )
        )
        return cls(
            sorted_df,
            list(features),
            categorical_columns(df),
            label,
            key,
            partitions,
            num_rows,
        )

    def where(self, condition: Column) -> "TrainingSet":
        """Filter the rows without repartitioning."""
        return replace(self, rows=self.rows.where(condition))


def _codes_by_frequency(
    df: DataFrame, exprs: Mapping[str, str]
) -> dict[str, list[int]]:
    """Return each column's category codes, most frequent first.

    The codes come from capped dictionaries, so there are few enough to collect to the driver.
    """
    if not exprs:
        return {}
    codes_df = melt(
        df, (f"coalesce(int({expr}), {_NULL_CODE})" for expr in exprs.values())
    )
    counts = codes_df.groupBy("position", "value").count().toArrow().to_pylist()
    ranked = sorted(counts, key=lambda row: (-row["count"], row["value"]))
    return {
        name: [row["value"] for row in ranked if row["position"] == index]
        for index, name in enumerate(exprs)
    }


def _round_mean(mean: float) -> float:
    """Round to 10 significant digits so that summation order does not change imputed values between runs."""
    return float(f"{mean:.10g}") if math.isfinite(mean) else 0.0
