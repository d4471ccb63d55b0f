"""Model evaluation with a holdout split or k-fold cross-validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flatworth.models.boosting import BoostedModel
from flatworth.models.label_range import LabelRange
from flatworth.models.layout import PACKED, TrainingSet, pack_features
from flatworth.models.settings import BoostingSettings
from flatworth.operators.metrics import regression_metrics, rmse_by_fold
from flatworth.operators.splits import approx_holdout, in_fold
from flatworth.session import map_concurrently, materialize

PREDICTION = "prediction"
IS_VALIDATION = "is_validation"
FOLD = "fold"

# Fraction of each fold's training rows held out for early stopping.
INNER_VALIDATION_SHARE = 0.1


@dataclass(frozen=True)
class Holdout:
    """A model fitted on the training split, with ``predictions`` for all rows and validation ``scores``."""

    model: BoostedModel
    predictions: DataFrame
    scores: Mapping[str, float | None]

    def report(self) -> dict[str, Any]:
        """Return the validation scores and model settings."""
        return {"validation": dict(self.scores), **self.model.report()}


def prepare_holdout(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    partitions: int,
    extra_cols: Sequence[str] = (),
) -> TrainingSet:
    """Prepare a training set that includes the ``is_validation`` split column."""
    return TrainingSet.prepare(
        df, features, label, key, partitions, [IS_VALIDATION, *extra_cols]
    )


def score_holdout(
    training: TrainingSet, settings: BoostingSettings, bounds: LabelRange | None = None
) -> Holdout:
    """Fit on the training split and evaluate on the validation split, clipping predictions to ``bounds`` if given."""
    model = BoostedModel.fit(training, settings, col(IS_VALIDATION))
    predictions = model.predict_packed(training.rows, PREDICTION).drop(PACKED)
    if bounds:
        predictions = predictions.withColumn(PREDICTION, bounds.clip(col(PREDICTION)))
    metrics = ("scored_rows", "rmse", "mae", "r2")
    scores = regression_metrics(
        predictions.where(IS_VALIDATION), training.label, PREDICTION, measures=metrics
    )
    return Holdout(model, predictions, scores.first().asDict())


def compare_models(
    training: TrainingSet, candidates: Mapping[str, BoostingSettings]
) -> dict[str, Holdout]:
    """Evaluate the candidate settings concurrently on the same holdout split."""
    results = map_concurrently(
        training.rows.sparkSession,
        partial(score_holdout, training),
        candidates.values(),
    )
    return dict(zip(candidates, results, strict=True))


def fit_fold(
    training: TrainingSet, settings: BoostingSettings, fold: int
) -> tuple[BoostedModel, DataFrame]:
    """Fit a model on all other folds and return it with its predictions for ``fold``."""
    is_inner_validation = None
    if settings.patience is not None:
        is_inner_validation = approx_holdout(
            training.rows, training.key, INNER_VALIDATION_SHARE, settings.seed
        )
    is_held_out = in_fold(fold, FOLD)
    model = BoostedModel.fit(
        training.where(~is_held_out), settings, is_inner_validation
    )
    return model, model.predict_packed(
        training.rows.where(is_held_out), PREDICTION
    ).drop(PACKED)


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results: one model per fold, out-of-fold predictions and fold scores."""

    models: Sequence[BoostedModel]
    out_of_fold: DataFrame
    scores: Mapping[str, Any]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean of the fold models' predictions, in one pass and without a shuffle."""
        fold_cols = [f"_fold{fold}" for fold in range(len(self.models))]
        scored = df.withColumn(PACKED, pack_features(self.models[0].layout.names))
        for fold_col, model in zip(fold_cols, self.models, strict=True):
            scored = model.predict_packed(scored, fold_col)
        return scored.withColumn(
            output_col, expr(" + ".join(fold_cols)) / len(fold_cols)
        ).drop(PACKED, *fold_cols)

    def report(self) -> dict[str, Any]:
        """Return the fold scores and model settings."""
        return {
            **self.scores,
            **self.models[0].report(),
            "rounds_kept": [model.rounds for model in self.models],
        }


def cross_validate(
    training: TrainingSet, settings: BoostingSettings, num_folds: int
) -> CrossValidation:
    """Fit and evaluate every fold of a training set that has a ``fold`` column.

    Folds are fitted concurrently because a single fit leaves the cluster idle between tree levels.
    """
    results = map_concurrently(
        training.rows.sparkSession,
        partial(fit_fold, training, settings),
        range(num_folds),
    )
    models, predictions = zip(*results, strict=True)
    out_of_fold = materialize(reduce(DataFrame.unionByName, predictions))
    return CrossValidation(
        models, out_of_fold, fold_scores(out_of_fold, training.label)
    )


def fold_scores(out_of_fold: DataFrame, label: str) -> dict[str, Any]:
    """Return the RMSE of each fold, with the mean and population standard deviation across folds."""
    folds = sorted(rmse_by_fold(out_of_fold, label, PREDICTION, FOLD).collect())
    return {
        "fold_rmse": {row.fold: row.rmse for row in folds},
        "mean_rmse": folds[0].mean_rmse,
        "std_rmse": folds[0].std_rmse,
    }
