"""Fit the four preprocessing recipes that turn raw resales into numeric model inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from flatworth.models.validation import FOLD, IS_VALIDATION
from flatworth.operators import cleaning
from flatworth.operators.category_encoding import CategoryIndexer, LabelEncoder
from flatworth.operators.columns import (
    align_columns,
    drop_columns,
    drop_text_columns,
    numeric_columns,
    text_columns,
)
from flatworth.operators.quantiles import exact_medians
from flatworth.operators.scaling import Scaler
from flatworth.operators.splits import FOLDS, SEED, kfold
from flatworth.operators.target_encoding import TargetEncoder
from flatworth.plans import features, resales
from flatworth.plans.recipes import (
    CategoricalRecipe,
    HoldoutRecipe,
    Recipe,
    TunedRecipe,
)
from flatworth.plans.resales import (
    KEY,
    LEASE_YEAR,
    MARKET_CATEGORIES,
    PRICE,
    SALE_MONTH,
    get_split_key,
    filter_positive_prices,
)
from flatworth.session import (
    map_concurrently,
    run_concurrently,
    configure_codegen_limit,
)
from flatworth.sources.tables import LINE_ID

# The tuned model's categorical columns: target-encoded by mean price, and label-encoded by rank.
TUNED_PRICE_CATEGORIES = ("pri_sch_name", "sec_sch_name", "postal_sector")
TUNED_RANK_CATEGORIES = ("town", "flat_type", "flat_model", "planning_area", "mrt_name")

# Columns that duplicate others and are excluded from the categorical model.
REDUNDANT_COLUMNS = (
    "mid_storey",
    "floor_area_sqft",
    "lease_commence_date",
    "tranc_yearmonth",
    "address",
)

_TRAINING_ONLY_COLUMNS = (PRICE, FOLD, IS_VALIDATION)


@dataclass(frozen=True)
class ModelInputs:
    """Train and test DataFrames with the same ``features``, and the fitted ``recipe`` that produced them.

    Key, price and fold columns are passed through but are not features.
    """

    train: DataFrame
    test: DataFrame
    recipe: Recipe

    @property
    def features(self) -> list[str]:
        """The feature column names, in order."""
        return get_numeric_features(self.train)


def get_numeric_features(sales_df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding identifiers and training-only columns."""
    return numeric_columns(sales_df, {KEY, LINE_ID, *_TRAINING_ONLY_COLUMNS})


def build_holdout_inputs(
    train_df: DataFrame, test_df: DataFrame, seed: int = SEED, folds: int = FOLDS
) -> ModelInputs:
    """Clean, featurize and target-encode the test data and the training rows with a positive price.

    Cleaning runs first, which loses features: the lease year is dropped before ages are derived,
    Y/N flags are lowercased before parsing, and zero-filling leaves no nulls for median imputation.
    ``build_leak_free_inputs`` preserves these features.
    """
    spark = train_df.sparkSession
    labeled_df = filter_positive_prices(train_df)
    train_base_df, test_base_df, fold = run_concurrently(
        spark,
        lambda: HoldoutRecipe.featurize(labeled_df),
        lambda: HoldoutRecipe.featurize(test_df),
        lambda: kfold(labeled_df, get_split_key(labeled_df), folds, seed),
    )
    train_base_df = train_base_df.withColumn(FOLD, fold)
    scaler, encoder = run_concurrently(
        spark,
        lambda: Scaler.fit(train_base_df, resales.SCHOOL_COLUMNS),
        lambda: TargetEncoder.fit(train_base_df, PRICE, MARKET_CATEGORIES, FOLD),
    )
    return _build_encoded_inputs(
        HoldoutRecipe(scaler, encoder), train_base_df, test_base_df
    )


def build_leak_free_inputs(
    sales_df: DataFrame, seed: int = SEED, folds: int = FOLDS
) -> DataFrame:
    """Apply the holdout recipe without losing features, fitting only on rows where ``is_validation`` is false."""
    is_train = ~col(IS_VALIDATION)
    train_df = sales_df.where(is_train)
    medians, fold = run_concurrently(
        sales_df.sparkSession,
        lambda: exact_medians(
            train_df, [*resales.SCHOOL_MEDIAN_COLUMNS, *resales.AMENITY_DISTANCES]
        ),
        lambda: kfold(train_df, get_split_key(sales_df), folds, seed),
    )
    imputed_df = cleaning.fill_missing(
        cleaning.coerce_numeric(sales_df, [LEASE_YEAR]), medians
    )
    cleaned_df = features.clean_sales(
        imputed_df, untouched=[KEY, PRICE, SALE_MONTH, LEASE_YEAR]
    )
    # Validation rows form an extra fold with masked prices. Their out-of-fold mean then equals
    # the mean over all training rows, so one lookup encodes both training and validation rows.
    base_df = features.add_base_features(cleaned_df, {}, ignore_case=True).withColumns(
        {FOLD: when(is_train, fold), "known_price": when(is_train, col(PRICE))}
    )
    scaler, encoder = run_concurrently(
        sales_df.sparkSession,
        lambda: Scaler.fit(base_df.where(is_train), resales.SCHOOL_COLUMNS),
        lambda: TargetEncoder.fit(base_df, "known_price", MARKET_CATEGORIES, FOLD),
    )
    features_df = features.derive_features(
        base_df.drop("known_price"), features.scores(scaler, {})
    )
    return drop_text_columns(
        encoder.transform_out_of_fold(features_df, KEY), keep=[KEY]
    )


def build_tuned_inputs(
    train_df: DataFrame,
    test_df: DataFrame,
    seed: int = SEED,
    folds: int = FOLDS,
    numeric_affiliation: bool = False,
) -> ModelInputs:
    """Featurize and encode the test data and the training rows with a positive price.

    Each dataset is imputed with its own medians.
    """

    def featurize(df: DataFrame) -> tuple[DataFrame, features.Medians]:
        medians = exact_medians(
            df, [name for name in resales.SCHOOL_MEDIAN_COLUMNS if name in df.columns]
        )
        return features.add_tuned_features(df, medians, numeric_affiliation), medians

    labeled_df = filter_positive_prices(train_df)
    (train_base_df, medians), (test_base_df, _), fold, label_encoder = run_concurrently(
        train_df.sparkSession,
        lambda: featurize(labeled_df),
        lambda: featurize(test_df),
        lambda: kfold(labeled_df, get_split_key(labeled_df), folds, seed),
        lambda: LabelEncoder.fit(labeled_df, test_df, TUNED_RANK_CATEGORIES),
    )
    train_base_df = train_base_df.withColumn(FOLD, fold)
    target_encoder = TargetEncoder.fit(
        train_base_df, PRICE, TUNED_PRICE_CATEGORIES, FOLD
    )
    return _build_encoded_inputs(
        TunedRecipe(medians, numeric_affiliation, target_encoder, label_encoder),
        train_base_df,
        test_base_df,
    )


def build_categorical_inputs(train_df: DataFrame, test_df: DataFrame) -> ModelInputs:
    """Drop redundant columns and index string columns as unordered categories fitted on ``train_df`` only.

    Test columns are matched by name: missing columns are filled with 0 and extra columns are dropped.
    """
    spark = configure_codegen_limit(train_df.sparkSession)
    train_df = drop_columns(train_df, REDUNDANT_COLUMNS)
    recipe = CategoricalRecipe(
        CategoryIndexer.fit(train_df, text_columns(train_df, [KEY]))
    )
    encoded_dfs = map_concurrently(
        spark, recipe.transform, [train_df, align_to_training(test_df, train_df)]
    )
    return ModelInputs(*encoded_dfs, recipe)


def align_to_training(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Align ``test_df`` to the columns, order and types of ``train_df``.

    Price and split columns are excluded, as is the line ID unless ``test_df`` already has one.
    """
    excluded_cols = {*_TRAINING_ONLY_COLUMNS, *({LINE_ID} - set(test_df.columns))}
    return align_columns(
        test_df,
        {name: dtype for name, dtype in train_df.dtypes if name not in excluded_cols},
    )


def _build_encoded_inputs(
    recipe: HoldoutRecipe | TunedRecipe, train_df: DataFrame, test_df: DataFrame
) -> ModelInputs:
    encoded_train_df, encoded_test_df = run_concurrently(
        configure_codegen_limit(train_df.sparkSession),
        lambda: recipe.encode(train_df, out_of_fold=True),
        lambda: recipe.encode(test_df),
    )
    numeric_train_df = drop_text_columns(encoded_train_df, keep=[KEY])
    return ModelInputs(
        numeric_train_df, align_to_training(encoded_test_df, numeric_train_df), recipe
    )
