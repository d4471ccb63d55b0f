"""Tests that CSV files load without losing rows. The malformed lines are synthetic."""

import csv
import random

import pytest
from pyspark.sql.functions import col

from flatworth.operators.splits import kfold
from flatworth.plans.resales import load_resales, load_train, get_split_key
from flatworth.queries.data import TEST, read
from flatworth.sources import sinks
from flatworth.sources.tables import load_table
from tests.support import assert_same_rows, values


def test_csv_round_trip_preserves_all_sales(spark, large_dir, hostile_dir, tmp_path):
    sales = read(spark, large_dir, TEST).union(read(spark, hostile_dir, TEST))
    sinks.write_csv(sales, f"{tmp_path}/sales")
    loaded = load_resales(spark, f"{tmp_path}/sales")
    assert_same_rows(loaded.select("id"), sales.select("id"))
    multiline_dfs = [
        df.where(col("address").contains("\n")).select("id", "address")
        for df in (loaded, sales)
    ]
    assert not multiline_dfs[1].isEmpty()
    assert_same_rows(*multiline_dfs)


@pytest.mark.parametrize(("width", "line_end"), [(1, "\n"), (3, "\r\n")])
def test_multiline_fields_are_preserved_across_partitions(
    spark, tmp_path, configure, as_if_large, width, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "512")
    rng = random.Random(width)
    column_names = ["a", "b", "c"][:width]
    tokens = ["\n", "\n", "\r\n", "\r", '"', ",", "x", ",".join(column_names)]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in column_names)
        for _ in range(400)
    ]
    with (tmp_path / "data.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([column_names, *rows])
    loaded = load_table(
        spark, str(tmp_path), csv_types=dict.fromkeys(column_names, "string")
    )
    assert [
        tuple(row[name] for name in column_names)
        for row in loaded.orderBy("id").collect()
    ] == rows


def test_malformed_lines_raise_unless_quarantined(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        'n,text\n1,"open\n2,fine\n3,"two\nlines"\n4\n5,stray"\n6,"open\n7,x\n8,y",z\n'
    )
    with pytest.raises(ValueError, match="data.csv has a broken line"):
        load_table(spark, f"{tmp_path}/data.csv")
    loaded = load_table(spark, f"{tmp_path}/data.csv", quarantine=f"{tmp_path}/rejects")
    assert values(loaded, "text") == ["fine", "two\nlines", "x"]
    rejects = spark.read.parquet(f"{tmp_path}/rejects").select("line_id", "reason")
    assert dict(rejects.collect()) == dict.fromkeys([1, 6, 7, 9], "malformed") | {
        5: "wrong_field_count"
    }


def test_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,floor_area_sqm,resale_price\n1,80,400000\n")
    (tmp_path / "b.csv").write_text("id,resale_price,floor_area_sqm\n2,400000,80\n")
    with pytest.raises(ValueError, match="headers of .* differ"):
        load_resales(spark, str(tmp_path))


def test_generated_ids_for_view_follow_sorted_row_values(spark):
    spark.range(6).selectExpr("string(2 - id % 3) AS town").createOrReplaceTempView(
        "unnumbered"
    )
    assert_same_rows(load_resales(spark, "unnumbered"), zip("001122", range(6)))


def test_folds_are_balanced_with_null_or_duplicate_ids(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("id,resale_price\n" + ",100\n7,100\n" * 25)
    sales = load_train(spark, f"{tmp_path}/sales.csv", str(tmp_path))
    assert (
        values(
            sales.groupBy(kfold(sales, get_split_key(sales)).alias("fold")).count(),
            "count",
            "fold",
        )
        == [10] * 5
    )
