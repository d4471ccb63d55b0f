"""Test the physical plan properties that determine performance at scale."""

import re

from flatworth.plans import exploration
from flatworth.queries import encoding, features, profiling, splits
from flatworth.queries.data import TRAIN, read
from tests.support import final_plan


def test_null_counts_unpivots_after_aggregation(spark, small_dir):
    plan = final_plan(profiling.null_counts(spark, small_dir))
    assert plan.count("FileScan") == 1 and plan.rindex("Generate") < plan.index(
        "HashAggregate"
    )


def test_explore_does_not_shuffle_on_string_columns(spark, small_dir, monkeypatch):
    plans, materialize = [], exploration.materialize
    monkeypatch.setattr(
        exploration,
        "materialize",
        lambda df: plans.append(final_plan(df)) or materialize(df),
    )
    result = exploration.explore(read(spark, small_dir, TRAIN))
    report_plans = list(map(final_plan, result.reports.values()))
    scan_plans = [plan for plan in plans + report_plans if "FileScan" in plan]
    assert (
        sum("FileScan" in plan for plan in report_plans) == 1 and len(scan_plans) <= 5
    )
    shuffle_keys = {
        key
        for plan in scan_plans
        for key in re.findall(r"hashpartitioning\((\w+)", plan)
    }
    assert shuffle_keys <= {"pos_a", "position"}
    assert "Exchange" not in final_plan(result.table)


def test_label_and_fold_splits_scan_once_without_shuffle(spark, small_dir):
    for query in (features.split_features_label, splits.filter_fold):
        plan = final_plan(query(spark, small_dir))
        assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_small_lookup_tables_reuse_one_broadcast(spark, small_dir):
    plan = final_plan(encoding.target_encode_apply(spark, small_dir))
    assert (
        plan.count("BroadcastHashJoin") == 20
        and plan.count("+- BroadcastExchange") == 1
    )


def test_encoding_capped_categories_needs_no_shuffle_or_join(spark, small_dir):
    plan = final_plan(features.cv_prepare(spark, small_dir))
    assert plan.count("FileScan") == 2 and not re.search("Exchange|Join", plan)


def test_read_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read(session, small_dir, TRAIN).first()
    assert session.conf.getAll == original_conf
