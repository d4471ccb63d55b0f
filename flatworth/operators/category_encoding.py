"""Integer encoding of string columns, using full vocabularies or capped dictionaries for tree models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length, lit, row_number

from flatworth.functions.sqltext import literal, quoted
from flatworth.operators.categories import (
    MAX_CATEGORIES,
    category_counts,
    train_test_counts,
)
from flatworth.operators.columns import with_sql_columns
from flatworth.operators.lookup import Lookup
from flatworth.operators.ranking import number_rows
from flatworth.session import materialize
from flatworth.sources import sinks, storage

# Placeholder for null in a vocabulary.
NULL_LABEL = "nan"

# Maximum serialized size, in bytes, for inlining a column's capped dictionary as a literal in the query plan.
CONSTANT_BYTES = 64 * 1024


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each value as its zero-based rank, in code point order, across train and test.

    ``vocabulary`` has ``column_name``, ``category``, ``train_rows``, ``test_rows`` and ``code``. It stays
    distributed, so it can scale with the data.
    """

    columns: tuple[str, ...]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, train: DataFrame, test: DataFrame, columns: Sequence[str]
    ) -> "LabelEncoder":
        """Build the vocabulary for all columns with a single sort."""
        label_exprs = {name: _label_sql(name) for name in columns}
        counts = train_test_counts(
            with_sql_columns(train, label_exprs),
            with_sql_columns(test, label_exprs),
            columns,
        )
        return cls(
            tuple(columns),
            number_rows(counts, ["category"], "code", within="column_name"),
        )

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Replace each column with its bigint code. Out-of-vocabulary values become null."""
        labelled = with_sql_columns(
            df, {name: _label_sql(name) for name in self.columns}
        )
        code_cols = _code_columns(self.columns)
        encoded = self._lookup.attach(labelled, code_cols, key)
        return with_sql_columns(encoded, code_cols).drop(*code_cols.values())

    def save(self, folder: str) -> None:
        """Save the encoder to ``folder``, overwriting any existing one."""
        sinks.write_table(self.vocabulary, f"{folder}/vocabulary")
        storage.write_json(
            self.vocabulary.sparkSession, f"{folder}/columns.json", self.columns
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LabelEncoder":
        """Load an encoder written by ``save``."""
        columns = storage.read_json(spark, f"{folder}/columns.json")
        return cls(tuple(columns), spark.read.parquet(f"{folder}/vocabulary"))

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(
            self.vocabulary.selectExpr("column_name", "category", "code AS value")
        )


@dataclass(frozen=True)
class CategoryIndexer:
    """Indexes each column's most frequent training values and pools the rest into an "other" bucket.

    ``dictionary`` has one row per ``column_name`` and ``code`` in use, with its ``category`` and ``row_count``.
    Frequent values are indexed from 0 in code point order. The "other" bucket has ``pooled_code``, a null
    category, and its number of distinct values in ``value_count``.
    """

    columns: tuple[str, ...]
    pooled_code: int
    dictionary: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], limit: int = MAX_CATEGORIES
    ) -> "CategoryIndexer":
        """Index the ``limit - 1`` most frequent values per column, breaking ties by ascending value."""
        counts = category_counts(df, columns).where("category IS NOT NULL")
        return cls(
            tuple(columns),
            limit - 1,
            materialize(build_capped_dictionary(counts, limit - 1)),
        )

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Replace each column with its code and mark it as nominal in the ML metadata. Nulls are preserved.

        This is a projection, falling back to a join only for dictionaries too large to inline.
        """
        lookup_cols = _code_columns(
            [name for name in self.columns if name not in self._constants]
        )
        encoded = self._lookup.attach(df, lookup_cols, key) if lookup_cols else df
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.pooled_code + 1}}

        def code_sql(name: str) -> str:
            if name in lookup_cols:
                return f"if({quoted(name)} IS NULL, NULL, coalesce({lookup_cols[name]}, {self.pooled_code}))"
            # array_position is 1-based and returns 0 for no match, which pmod wraps around to the pooled code.
            position = f"array_position({self._constants[name]}, binary(string({quoted(name)})))"
            return f"int(pmod({position} - 1, {self.pooled_code + 1}))"

        replacements = {
            name: expr(code_sql(name)).alias(name, metadata=metadata)
            for name in self.columns
        }
        return encoded.select(
            *(replacements.get(name, quoted(name)) for name in df.columns)
        )

    def save(self, folder: str) -> None:
        """Save the indexer to ``folder``, overwriting any existing one."""
        sinks.write_table(self.dictionary, f"{folder}/dictionary")
        storage.write_json(
            self.dictionary.sparkSession,
            f"{folder}/codes.json",
            [self.columns, self.pooled_code],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryIndexer":
        """Load an indexer written by ``save``."""
        columns, pooled_code = storage.read_json(spark, f"{folder}/codes.json")
        return cls(
            tuple(columns), pooled_code, spark.read.parquet(f"{folder}/dictionary")
        )

    @property
    def _kept(self) -> DataFrame:
        return self.dictionary.where("category IS NOT NULL")

    @cached_property
    def _constants(self) -> dict[str, str]:
        """A SQL array of categories, ordered by code, for each column whose dictionary is small enough to inline."""
        if self.pooled_code >= MAX_CATEGORIES:
            return {}
        as_json = expr(
            "to_json(sort_array(collect_list(struct(code, binary(category) AS value))).value) AS listed"
        )
        inlinable = (
            self._kept.groupBy("column_name")
            .agg(as_json)
            .where(length("listed") <= CONSTANT_BYTES)
        )
        return {
            name: f"from_json('{values}', 'array<binary>')"
            for name, values in inlinable.collect()
        }

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self._kept.selectExpr("column_name", "category", "code AS value"))


def build_capped_dictionary(counts: DataFrame, top_k: int) -> DataFrame:
    """Assign codes to each column's ``top_k`` most frequent values and pool the rest into an "other" bucket.

    The bucket's counts are the column totals minus those of the top values.
    """
    values = counts.withColumn("value_count", lit(1).cast("bigint"))
    window = Window.partitionBy("column_name")
    # Spark pushes this rank filter down before the shuffle, so each task shuffles only its local
    # top k per column instead of the whole vocabulary.
    top_values = (
        values.withColumn(
            "code", row_number().over(window.orderBy(desc("row_count"), "category"))
        )
        .where(col("code") <= top_k)
        .withColumn("code", row_number().over(window.orderBy("category")) - 1)
    )
    other_buckets = (
        values.drop("category")
        .union(top_values.selectExpr("column_name", "-row_count", "-value_count"))
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("value_count").alias("value_count"),
        )
        .where("value_count > 0")
        .withColumn("code", lit(top_k))
    )
    return top_values.unionByName(other_buckets, allowMissingColumns=True).select(
        "column_name", "code", "category", "row_count", "value_count"
    )


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the columns marked as nominal in their ML metadata."""
    return [
        f.name
        for f in df.schema
        if f.metadata.get("ml_attr", {}).get("type") == "nominal"
    ]


def _label_sql(name: str) -> str:
    return f"coalesce(string({quoted(name)}), {literal(NULL_LABEL)})"


def _code_columns(columns: Sequence[str]) -> dict[str, str]:
    return {name: f"_code{index}" for index, name in enumerate(columns)}
