"""Tests for the codegen settings and broadcast limits that let jobs scale to large tables."""

import json
import time
from dataclasses import replace

import pytest
from flatworth.models.layout import TrainingSet
from flatworth.operators.lookup import ENTRY_OVERHEAD_BYTES, SHARED_BYTES, Lookup
from flatworth.queries import features
from tests.support import assert_same_rows, final_plan, write_synthetic_sales

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture(scope="module")
def sales_dir(spark, tmp_path_factory):
    return write_synthetic_sales(spark, tmp_path_factory.mktemp("sales"), rows=300)


def test_training_sets_huge_method_limit_in_new_session(spark):
    session = spark.newSession()
    TrainingSet.prepare(
        session.range(5).selectExpr("id", "id AS x", "id AS y"), ["x"], "y", "id", 1
    )
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"


@pytest.mark.parametrize(
    "query",
    [features.tuned_model_inputs, features.main_model_inputs, features.cv_prepare],
)
def test_model_input_queries_set_huge_method_limit_in_new_session(
    spark, sales_dir, query
):
    assert (
        query(spark.newSession(), sales_dir).sparkSession.conf.get(
            HUGE_METHOD_LIMIT_KEY
        )
        == "8000"
    )


def test_large_lookup_is_excluded_from_shared_broadcast(spark):
    entries = spark.range(SHARED_BYTES // ENTRY_OVERHEAD_BYTES).selectExpr(
        "CASE id WHEN 0 THEN 'a' WHEN 1 THEN 'b' ELSE 'c' END AS column_name",
        "string(id) AS category",
        "id AS value",
    )
    df = spark.range(3).selectExpr("id", *(f"string(id) AS {name}" for name in "abc"))
    joined = (
        Lookup(entries)
        .attach(df, {name: f"{name}_value" for name in "abc"}, "id")
        .drop(*"abc")
    )
    plan = final_plan(joined)
    assert (
        plan.count("BroadcastHashJoin") == 3 and plan.count("+- BroadcastExchange") == 2
    )
    assert_same_rows(
        joined, [(0, 0, None, None), (1, None, 1, None), (2, None, None, 2)]
    )
