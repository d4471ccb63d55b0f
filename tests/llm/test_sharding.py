import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from flatworth.llm import queries
from flatworth.llm.sharding import (
    Sharding,
    _choose_splitters,
    assign_shards,
    record_size,
    write_shards,
)
from flatworth.session import create_local_df
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    create_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import final_plan


def assert_shards_balanced(rows, n_shards, size=lambda row: row.size):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(n_shards))
    mean_shard_size = sum(map(size, rows)) / n_shards
    max_record_size = max(map(size, rows))
    for shard in range(n_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert abs(sum(map(size, rows_by_shard[shard])) - mean_shard_size) <= max(
            max_record_size, 0.002 * mean_shard_size
        )


def test_document_shards_are_balanced_without_python_udfs(spark, medium_dir):
    result_df = queries.document_shards(spark, medium_dir)
    plan = final_plan(result_df)
    rows = collect_by_id(result_df)
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
    assert_shards_balanced(list(rows.values()), 24)
    texts = {
        i: row.text.encode()
        for i, row in collect_by_id(
            queries.read(spark, medium_dir, "documents")
        ).items()
    }
    assert {
        i: (row.size, row.text_crc32, row.law, row.grown_shard)
        for i, row in rows.items()
    } == {
        i: (len(text) + 8, zlib.crc32(text), "bytes", None) for i, text in texts.items()
    }


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            (7, 8)
            if i % 3 == 0
            else (rng.randrange(10**6), int(rng.paretovariate(1.5) * 300))
        )
        for i in range(30_000)
    ]
    return create_local_df(spark, rows, "key bigint, size bigint")


def test_shards_stay_sorted_and_balanced_under_key_and_size_skew(skewed):
    rows = assign_shards(skewed, ["key"], col("size"), Sharding(7)).collect()
    assert len(rows) == 30_000
    assert_shards_balanced(rows, 7)
    keys = [row.key for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert keys == sorted(keys)


def test_splits_oversized_ranges(skewed):
    records_df = skewed.select(
        struct("key", monotonically_increasing_id()).alias("key"), "size"
    )
    _, range_totals = _choose_splitters(records_df, Sharding(2, max_range_rows=100))
    assert sum(totals.rows for totals in range_totals) == 30_000
    assert max(totals.rows for totals in range_totals) <= 100


def test_distributes_duplicate_rows_evenly(spark):
    rows = assign_shards(
        documents(spark, ["same"] * 90, ids=[1] * 90),
        ["text"],
        record_size(),
        Sharding(9),
    ).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(9) for slot in range(10)
    ]


def test_oversized_records_do_not_produce_empty_shards(spark):
    records_df = spark.range(602).selectExpr(
        "id", "if(id IN (0, 301), 1000000, 10) AS size"
    )
    sizes_df = (
        assign_shards(records_df, ["id"], col("size"), Sharding(8))
        .groupBy("shard")
        .sum("size")
    )
    assert [size for _, size in sorted(sizes_df.collect())] == [
        1_000_000,
        1000,
        1000,
        1000,
    ] * 2


def test_write_shards_preserves_edge_case_documents(spark, tmp_path):
    docs_df = add_conflicting_columns(create_edge_case_documents(spark))
    rows = write_shards(
        assign_shards(docs_df, ["doc_id"], record_size(), Sharding(3)),
        str(tmp_path / "out"),
    ).collect()
    assert sorted(row.text or "" for row in rows) == sorted(
        row.text or "" for row in docs_df.collect()
    )
    assert_shards_balanced(rows, 3, size=lambda row: len((row.text or "").encode()) + 8)
    assert_extra_columns_preserved(rows, replaced=("shard", "slot"))


def test_empty_input_has_no_shards(spark):
    result_df = assign_shards(
        documents(spark, []), ["doc_id"], record_size(), Sharding(3)
    )
    assert result_df.select("shard", "slot").collect() == []
