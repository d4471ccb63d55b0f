"""Tests for lookups and encoders against row-by-row reference calculations."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from flatworth.operators.categories import category_counts
from flatworth.operators.category_encoding import (
    CONSTANT_BYTES,
    CategoryIndexer,
    LabelEncoder,
    build_capped_dictionary,
    categorical_columns,
)
from flatworth.operators.encoder_store import EncoderStore
from flatworth.operators.joins import BROADCAST_BYTES_SETTING
from flatworth.operators.lookup import ENTRY_OVERHEAD_BYTES, Lookup
from flatworth.operators.target_encoding import TargetEncoder
from flatworth.plans.resales import MARKET_CATEGORIES
from flatworth.queries import encoding
from flatworth.queries.data import TRAIN, read
from flatworth.session import create_local_df
from tests.support import assert_same_rows, final_plan, out_of_fold_means, values

LABELLED_SCHEMA = "id bigint, k string, y double, fold int"
ROWS = [
    (0, "a", 10.0, 0),
    (1, "a", 20.0, 1),
    (2, "a", 70.0, 1),
    (3, "b", 30.0, 0),
    (4, None, 120.0, 1),
]


@pytest.fixture(params=["BroadcastHashJoin", "SortMergeJoin"])
def join_operator(request, configure):
    """Force a lookup join strategy and return the operator expected in the physical plan."""
    if request.param == "SortMergeJoin":
        configure(BROADCAST_BYTES_SETTING, "0")
    return request.param


def keys(spark, *items):
    return create_local_df(spark, enumerate(items), "id bigint, k string").repartition(
        2
    )


def test_target_encoding_is_consistent_across_join_strategies(spark, join_operator):
    train = create_local_df(spark, ROWS, LABELLED_SCHEMA).repartition(2)
    encoder = TargetEncoder.fit(train, "y", fold="fold")
    assert values(encoder.transform_out_of_fold(train, "id"), "k_te") == [
        45,
        10,
        10,
        50,
        50,
    ]
    encoded = encoder.transform(keys(spark, "a", "b", "z", None, "A", ""), "id")
    assert values(encoded, "k_te") == pytest.approx([100 / 3, 30, 50, 50, 50, 50])
    assert join_operator in final_plan(encoded)


def test_scope_and_category_join_keys_do_not_collide(spark, join_operator):
    pairs = [(None, "x"), ("", "x"), ("1", "/x"), ("1/", "x"), (None, "0:/x")]
    entries = [
        ("k", category, scope, index) for index, (scope, category) in enumerate(pairs)
    ]
    lookup = Lookup(
        create_local_df(
            spark,
            entries,
            "column_name string, category string, scope string, value bigint",
        )
    )
    df = create_local_df(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "id bigint, s string, k string",
    )
    assert values(lookup.attach(df, {"k": "found"}, "id", "s"), "found") == list(
        range(len(pairs))
    )


def test_only_lookups_within_size_limit_are_broadcast(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 150 * ENTRY_OVERHEAD_BYTES)
    cardinalities = {"few": 5, "some": 100, "many": 1000}
    train = spark.range(1000).selectExpr(
        "id",
        "id AS y",
        *(f"string(id % {n}) AS `{c}`" for c, n in cardinalities.items()),
    )
    plan = final_plan(TargetEncoder.fit(train, "y").transform(train, "id"))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


@pytest.mark.parametrize("hot", ["'known'", "'unseen'", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, as_if_large, hot):
    encoder = TargetEncoder.fit(
        create_local_df(spark, [("known", 1.0)], "k string, y double"), "y"
    )
    df = spark.range(24_000).selectExpr("id", f"if(id < 12000, {hot}, string(id)) AS k")
    partition_sizes = [
        row["count"]
        for row in encoder.transform(df, "id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 1.4 * 24_000 / 8


def test_outlier_label_does_not_affect_its_own_encoding(spark):
    train = create_local_df(
        spark,
        [(0, "a", 1e30, None), (1, "a", 1.0, 1), (2, "a", math.nan, 2)],
        LABELLED_SCHEMA,
    )
    encoded = TargetEncoder.fit(train, "y", fold="fold").transform_out_of_fold(
        train, "id"
    )
    assert values(encoded, "k_te") == [1.0, 1e30, 5e29]


def test_out_of_fold_encodings_match_reference(spark, hostile_dir):
    prices = read(spark, hostile_dir, TRAIN).select("id", "resale_price")
    sales = encoding.target_encode_oof(spark, hostile_dir).join(prices, "id").toPandas()
    assert len(sales) == prices.count() and np.ptp(sales.fold.value_counts()) <= 1
    for name in MARKET_CATEGORIES:
        expected = out_of_fold_means(sales[name], sales.resale_price, sales.fold)
        assert list(sales[f"{name}_te"]) == pytest.approx(expected)


def test_target_encoder_save_load_round_trip(spark, tmp_path):
    TargetEncoder.fit(
        create_local_df(spark, ROWS, LABELLED_SCHEMA), "y", fold="fold"
    ).save(f"{tmp_path}/encoder")
    loaded = TargetEncoder.load(spark, f"{tmp_path}/encoder")
    assert values(loaded.transform(keys(spark, "b", "z"), "id"), "k_te") == [30, 50]


def test_encodings_are_null_doubles_without_labels(spark):
    encoded = TargetEncoder.fit(
        create_local_df(spark, [], LABELLED_SCHEMA), "y"
    ).transform(keys(spark, "a"), "id")
    assert (values(encoded, "k_te"), dict(encoded.dtypes)["k_te"]) == ([None], "double")


def test_label_encoder_orders_by_code_point_across_train_and_test(spark, join_operator):
    train = keys(spark, "b", None, "\U00020bb7")
    test = keys(spark, "Z", "b", "nan", "\uffff", "")
    encoder = LabelEncoder.fit(train, test, ["k"])
    assert values(encoder.transform(train, "id"), "k") == [2, 3, 5]
    assert values(encoder.transform(test, "id"), "k") == [1, 2, 3, 4, 0]


def test_rare_and_unseen_categories_share_fallback_code(spark):
    indexer = CategoryIndexer.fit(
        keys(spark, "z", "z", "c", "b", "d", None), ["k"], limit=3
    )
    assert_same_rows(
        indexer.dictionary,
        [("k", 0, "b", 1, 1), ("k", 1, "z", 2, 1), ("k", 2, None, 2, 2)],
    )
    encoded = indexer.transform(keys(spark, "z", "b", "c", "new", None), "id")
    assert (values(encoded, "k"), categorical_columns(encoded)) == (
        [1, 0, 2, 2, None],
        ["k"],
    )


def test_top_categories_use_single_scan_and_pre_shuffle_limit(spark, small_dir):
    plan = final_plan(
        build_capped_dictionary(
            category_counts(read(spark, small_dir, TRAIN), ["town", "address"]), 254
        )
    )
    assert plan.count("FileScan") == 1
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


class TestEncoderStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        store = EncoderStore(spark, f"{tmp_path}/store", ["k"], "y", "id")
        store.create(create_local_df(spark, ROWS, LABELLED_SCHEMA))
        return store

    @staticmethod
    def update(store, *changes):
        return store.update(
            create_local_df(
                store.spark, changes, "id bigint, k string, y double, at int"
            ),
            ["at"],
        )

    def test_upsert_applies_latest_change_and_is_idempotent(self, store):
        changes = [
            (3, "a", 20.0, 2),
            (3, "c", 99.0, 1),
            (9, "new", 5.0, 1),
            (9, "new", 5.0, 1),
        ]
        assert self.update(store, *changes)
        assert not self.update(store, *changes)
        assert store.latest_version() == 1
        assert_same_rows(
            store.encoder().means(), [("k", "a", 4, 30.0), ("k", "new", 1, 5.0)]
        )
        assert store.encoder().overall_mean == pytest.approx(245 / 6)

    def test_stale_change_in_later_batch_is_ignored(self, store):
        self.update(store, (3, "b", 40.0, 5))
        self.update(store, (3, "b", 1.0, 4), (0, "b", 60.0, 1))
        assert_same_rows(
            store.encoder().means(), [("k", "a", 2, 45.0), ("k", "b", 2, 50.0)]
        )

    def test_correcting_outlier_label_preserves_precision(self, store):
        self.update(store, (0, "a", 1e30, 1))
        self.update(store, (0, "a", 30.0, 2))
        assert_same_rows(
            store.encoder().means(), [("k", "a", 3, 40.0), ("k", "b", 1, 30.0)]
        )

    def test_interrupted_update_can_be_retried(self, store, tmp_path):
        self.update(store, (3, "b", 40.0, 1))
        (tmp_path / "store/version=1/totals/_SUCCESS").unlink()
        assert store.latest_version() == 0
        assert self.update(store, (3, "b", 40.0, 1))
        assert_same_rows(
            store.encoder().means().where("category = 'b'"), [("k", "b", 1, 40.0)]
        )


@pytest.mark.parametrize(
    ("padding", "limit", "joins"),
    [(0, 255, False), (CONSTANT_BYTES, 255, True), (0, 256, True)],
)
def test_category_codes_match_with_and_without_join(spark, padding, limit, joins):
    categories = ["", "'\"\\${a}", "a" + " " * padding, "\uffff", "\U0001f600"]
    indexer = CategoryIndexer.fit(keys(spark, *categories, None), ["k"], limit)
    encoded = indexer.transform(keys(spark, *categories, "A", None), "id")
    assert values(encoded, "k") == [0, 1, 2, 3, 4, limit - 1, None]
    assert encoded.dtypes == [("id", "bigint"), ("k", "int")]
    assert ("Join" in final_plan(encoded)) == joins


def test_all_null_training_column_maps_categories_to_fallback_code(spark):
    indexer = CategoryIndexer.fit(keys(spark, None), ["k"])
    assert values(indexer.transform(keys(spark, "a", None), "id"), "k") == [254, None]
