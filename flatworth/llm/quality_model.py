"""A factorisation machine (Rendle, 2010) that scores text quality.

Each feature i has a weight and a latent vector v_i, and each pair of features interacts with weight
<v_i, v_j>. The sum over all pairs takes linear time, because for each latent dimension::

    sum over i < j of v_i x_i v_j x_j = ((sum of v_i x_i)^2 - sum of (v_i x_i)^2) / 2

Spark ML fits the model across the executors. Scoring extracts the features and applies this identity in a single
pass over the texts, so it never stores or shuffles feature vectors.
"""

import io
import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, lit, pmod, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructType

from flatworth.llm.quality_features import FeatureSpace
from flatworth.llm.ragged import to_list_array
from flatworth.llm.tasks import flat_map_batches, text_bytes, with_kernel_columns
from flatworth.operators.columns import unique_column_name
from flatworth.operators.joins import SideTable
from flatworth.session import materialize
from flatworth.sources import storage

_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. Label sets over ``max_rows`` are deterministically downsampled to about that size."""

    space: FeatureSpace = FeatureSpace()
    rank: int = 4
    iterations: int = 40
    step_size: float = 0.1
    weight_decay: float = 0.002
    max_rows: int = 100_000
    tasks: int = 8
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``factors`` has one row per latent dimension and one column per feature."""

    space: FeatureSpace
    metadata: tuple[str, ...]
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Mapping[str, Column] | None = None,
        training: TrainingSettings = TrainingSettings(),
    ) -> "QualityModel":
        """Fit the model on ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

        ``metadata`` defines additional categorical features; null is its own category. Invalid labels, null ids
        and ids with conflicting labels are ignored. If either class is missing, the model predicts the smoothed
        positive rate for every text, which is 0.5 if there are no labels.
        """
        metadata, space = metadata or {}, training.space
        examples = _build_training_examples(documents, labels, metadata, training)
        n_rows, n_positives = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if n_positives in (0, n_rows):
            intercept = math.log((n_positives + 1) / (n_rows - n_positives + 1))
            return cls(
                space,
                tuple(metadata),
                intercept,
                np.zeros(space.size),
                np.zeros((training.rank, space.size)),
            )
        fm_model = FMClassifier(
            factorSize=training.rank,
            maxIter=training.iterations,
            stepSize=training.step_size,
            regParam=training.weight_decay,
            seed=training.seed,
        ).fit(examples)
        factors = np.ascontiguousarray(fm_model.factors.toArray().T)
        return cls(
            space,
            tuple(metadata),
            fm_model.intercept,
            fm_model.linear.toArray(),
            factors,
        )

    def score(
        self, documents: DataFrame, metadata: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= 0.5), including for empty texts."""
        if set(metadata or ()) != set(self.metadata):
            raise ValueError(
                f"The model was fitted with the metadata {list(self.metadata)}."
            )
        kernel = partial(
            _scores_kernel, documents.sparkSession.sparkContext.broadcast(self)
        )
        scored = with_kernel_columns(
            documents,
            kernel,
            "score double",
            text_bytes(),
            _hash_metadata(metadata or {}),
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def log_odds(
        self, offsets: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Compute the log-odds of sparse rows from ``FeatureSpace.encode``. Rows must be non-empty."""
        sum_by_row = partial(np.add.reduceat, indices=offsets[:-1])
        logits = self.intercept + sum_by_row(self.weights[features] * values)
        for component in self.factors:
            terms = component[features] * values
            logits += (sum_by_row(terms) ** 2 - sum_by_row(terms**2)) / 2
        return logits

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file, overwriting any existing one."""
        buffer = io.BytesIO()
        arrays = vars(self) | {
            "space": astuple(self.space),
            "metadata": np.array(self.metadata, str),
        }
        np.savez(buffer, **arrays)
        storage.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        arrays = np.load(io.BytesIO(storage.read_bytes(spark, path)))
        space = FeatureSpace(*arrays["space"].tolist())
        metadata = tuple(arrays["metadata"].tolist())
        return cls(
            space,
            metadata,
            arrays["intercept"].item(),
            arrays["weights"],
            arrays["factors"],
        )


def _hash_metadata(metadata: Mapping[str, Column]) -> Column:
    hashes = (
        xxhash64(lit(name), value.cast("string")) for name, value in metadata.items()
    )
    return array(*hashes).cast("array<bigint>")


def _build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Mapping[str, Column],
    training: TrainingSettings,
) -> DataFrame:
    """Materialise feature vectors and labels in an order that is independent of the input partitioning."""
    label = col("label").try_cast("double")
    labels_by_doc = labels.where(col("doc_id").isNotNull() & label.isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = labels_by_doc.agg(avg(label).alias("label")).where(label.isin(0, 1))
    sample_hash = pmod(xxhash64(lit(training.seed), "doc_id"), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, training.max_rows / max(valid_labels.count(), 1))
    sampled_labels = SideTable.store(
        valid_labels.withColumn("ticket", sample_hash).where(
            sample_hash < fraction * _SAMPLE_HASH_RANGE
        ),
        "doc_id",
    )

    label_col = unique_column_name(documents, "labelled")
    labelled = sampled_labels.attach(documents, label_col, how="inner")
    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("label", DoubleType())
        .add("ticket", LongType())
    )
    inputs = (
        text_bytes(),
        _hash_metadata(metadata),
        col(label_col)["label"],
        xxhash64(col(label_col)["ticket"], "text"),
    )
    vectors = flat_map_batches(
        labelled, partial(_feature_vectors_kernel, training.space), schema, *inputs
    ).dropDuplicates(["ticket"])
    return materialize(
        vectors.repartition(training.tasks, "ticket").sortWithinPartitions("ticket")
    )


def _encode_features(
    space: FeatureSpace, texts: pa.Array, metadata: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return space.encode(
        texts.to_pylist(), metadata.flatten().to_numpy().reshape(len(texts), -1)
    )


def _feature_vectors_kernel(
    space: FeatureSpace,
    texts: pa.Array,
    metadata: pa.Array,
    labels: pa.Array,
    tickets: pa.Array,
) -> dict:
    offsets, features, values = _encode_features(space, texts, metadata)
    # The VectorUDT struct layout of a sparse Spark ML vector.
    fields = {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), space.size, np.int32),
        "indices": to_list_array(features.astype(np.int32), offsets),
        "values": to_list_array(values, offsets),
    }
    return {
        "features": pa.StructArray.from_arrays(fields.values(), list(fields)),
        "label": labels,
        "ticket": tickets,
    }


def _scores_kernel(model: Broadcast, texts: pa.Array, metadata: pa.Array) -> dict:
    logits = model.value.log_odds(*_encode_features(model.value.space, texts, metadata))
    return {"score": (1 + np.tanh(logits / 2)) / 2}
