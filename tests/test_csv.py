"""Tests for parsing CSV lines, loading files and writing results. The malformed lines are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatworth.plans.resales import load_resales
from flatworth.queries import loading
from flatworth.queries.data import TEST, TEST_CSV, TRAIN_CSV, read
from flatworth.session import create_local_df
from flatworth.sources import sinks
from flatworth.sources.csv import MISSING_TOKENS, CsvLayout, parse_lines
from flatworth.sources.tables import load_lines, load_table
from tests.support import assert_same_rows, read_csv_folder, values

FIELD_STRATEGY = st.text(st.sampled_from('",\\# a1\0\t\uffff \U00020bb7'), max_size=6)


def create_lines_df(spark, *lines):
    return create_local_df(spark, enumerate(lines), "line_id bigint, line string")


def format_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def parse_with_csv_module(lines):
    """Yield the ID and fields of each valid line, mapping missing-value tokens to None."""
    (_, header), *data_lines = sorted(
        (row.line_id, row.line) for row in lines.collect()
    )
    column_names = header.lower().split(",")
    for line_id, line in data_lines:
        fields = next(csv.reader([line]))
        if (
            line != header
            and len(fields) == len(column_names)
            and line.count('"') % 2 == 0
        ):
            yield line_id, {
                n: None if field in MISSING_TOKENS else field
                for n, field in zip(column_names, fields)
            }


def try_cast_value(text, dtype):
    try:
        return (
            None
            if text is None
            else {"bigint": int, "double": float, "string": str}[dtype](text)
        )
    except ValueError:
        return None


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(FIELD_STRATEGY, FIELD_STRATEGY, FIELD_STRATEGY),
        min_size=40,
        max_size=40,
    ),
    st.booleans(),
)
def test_csv_module_output_round_trips(spark, rows, quote_all):
    lines = [
        format_csv_line(row, csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL)
        for row in rows
    ]
    parsed = parse_lines(
        create_lines_df(spark, "x,y,z", *lines), dict.fromkeys("xyz", "string")
    )
    assert [tuple(row) for row in parsed.collect()] == [
        tuple(field or None for field in row) for row in rows
    ]


def test_line_status_classification(spark):
    expected = {
        "a,b": "header",
        "1,2": "record",
        ",": "record",
        '"x\\",""""': "record",
        "": "empty",
        "1": "wrong_field_count",
        "1,2,": "wrong_field_count",
        '"1,2': "malformed",
        '1"1,2': "malformed",
        '"1" ,2': "malformed",
    }
    lines = create_lines_df(spark, *expected)
    assert (
        dict(lines.select("line", CsvLayout.of(lines).status()).collect()) == expected
    )


def test_long_field_is_not_truncated(spark):
    long_field = 'say "hi", ' * 200_000
    (row,) = parse_lines(
        create_lines_df(
            spark, "a,b", format_csv_line([long_field, 1], csv.QUOTE_MINIMAL)
        )
    ).collect()
    assert (row.a == long_field, row.b) == (True, 1)


def test_single_value_widens_inferred_type(spark):
    lines = create_lines_df(
        spark,
        "whole,gappy,point,huge,month,blank",
        "1,1,1,1,2016,",
        ' -2 ,NA,3.0,9223372036854775808,2016-05,"null"',
    )
    expected = ["bigint", "double", "double", "double", "string", "double"]
    assert [dtype for _, dtype in parse_lines(lines).dtypes] == expected


def test_type_override_preserves_leading_zeros(spark):
    lines = create_lines_df(spark, "Postal", "050004")
    assert parse_lines(lines).first().postal == 50004
    assert parse_lines(lines, {"Postal": "string"}).first().postal == "050004"


def test_header_only_input_can_be_profiled(spark):
    lines = create_lines_df(spark, "a,A,")
    layout = CsvLayout.of(lines)
    assert layout.columns == ["a", "a_1", "unnamed"]
    assert values(
        layout.profile(lines.where(layout.is_record())), "present_count", "position"
    ) == [0, 0, 0]


@pytest.mark.parametrize("query", [loading.csv_scan, loading.csv_scan_typed])
def test_scans_match_csv_module(spark, medium_dir, query):
    df = query(spark, medium_dir)
    expected = [
        (
            line_id,
            *(try_cast_value(fields[name], dtype) for name, dtype in df.dtypes[1:]),
        )
        for line_id, fields in parse_with_csv_module(read(spark, medium_dir, TRAIN_CSV))
    ]
    assert_same_rows(df, expected)


def test_raw_test_files_align_with_training_schema(spark, medium_dir):
    aligned = loading.align_columns(spark, medium_dir)
    assert aligned.dtypes == read(spark, medium_dir, TEST).dtypes
    expected = [
        (
            row_id,
            *(
                try_cast_value(fields.get(name, "0"), dtype)
                for name, dtype in aligned.dtypes[1:]
            ),
        )
        for row_id, (_, fields) in enumerate(
            parse_with_csv_module(read(spark, medium_dir, TEST_CSV))
        )
    ]
    assert_same_rows(aligned, expected)


def test_generated_ids_follow_csv_read_order(spark, tmp_path, configure, as_if_large):
    configure("spark.sql.files.maxPartitionBytes", "256")
    (tmp_path / "a.csv").write_text(
        "\ufeffN\r\n" + "".join(f"{n}\r\n" for n in range(50)), encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("N\n" + "".join(f"{n}\n" for n in range(50, 900)))
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"N\n900\n901"))
    assert values(load_table(spark, str(tmp_path)), "n") == list(range(902))
    assert values(load_lines(spark, str(tmp_path)), "line_id", "line_id") == list(
        range(905)
    )


def test_load_resales_preserves_ids_and_applies_known_types(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "id,postal,Latitude\n70,050004,1.3\n30,NIL,north\n"
    )
    assert_same_rows(
        load_resales(spark, f"{tmp_path}/sales.csv"),
        [(70, "050004", 1.3), (30, "NIL", None)],
    )


def test_generated_ids_follow_parquet_storage_order(spark, tmp_path):
    spark.range(0, 300, 1, 3).selectExpr("id * 2 AS n").write.parquet(
        f"{tmp_path}/table"
    )
    assert values(load_table(spark, f"{tmp_path}/table"), "n") == list(range(0, 600, 2))


def test_loads_catalog_table_by_name(spark):
    spark.range(3).toDF("ID").createOrReplaceTempView("three_sales")
    assert values(load_resales(spark, "three_sales"), "id") == [0, 1, 2]


def test_overwrite_archives_previous_output(spark, tmp_path):
    output_dir = tmp_path / "new" / "result"
    sinks.write_csv(spark.range(100), str(output_dir))
    sinks.write_csv(spark.range(1), str(output_dir))
    assert read_csv_folder(output_dir) == (["id"], [["0"]])
    (archived_dir,) = (tmp_path / "new" / "_superseded").glob("*/result")
    assert len(read_csv_folder(archived_dir)[1]) == 100
