"""Strict CSV parsing that classifies every line and infers types from all values.

Spark's built-in CSV reader pads short lines, tolerates stray quotes, and infers ``2016-05`` as a timestamp
and ``NA`` as a string. Here the input is a DataFrame of lines, each of which is either a valid RFC 4180 record
with the header's field count or gets a status explaining why it is not. ``csv_files`` builds that DataFrame
from files, merging each multiline record into a single row.
"""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)

from flatworth.functions.numeric import (
    is_decimal_sql,
    parse_bigint_sql,
    parse_double_sql,
)
from flatworth.functions.sqltext import literal, quoted
from flatworth.session import create_local_df
from flatworth.sources.sinks import stage_table

# Field values treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

RECORD = "record"
SKIPPED_STATUSES = ("header", "empty")
INVALID_STATUSES = ("wrong_field_count", "malformed")

BYTE_ORDER_MARK = "\ufeff"
_MISSING_TOKENS_SQL = ", ".join(map(literal, MISSING_TOKENS))

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

# Match a line that ends inside a quoted field and a line that starts inside one, respectively.
MULTILINE_START_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
MULTILINE_END_PATTERN = rf'^(?:[^"]++|"")*+"(?:,{_FIELD_PATTERN})*+\r?\z'

_FIELDS_COLUMN = "_fields"


@dataclass(frozen=True)
class CsvLayout:
    """The header of a set of CSV files, used to validate and parse the ``line`` column.

    Any line equal to the header is treated as a header, unless ``removed_headers`` marks them as already removed.
    """

    header: str
    removed_headers: bool = False

    @classmethod
    def of(cls, lines_df: DataFrame) -> "CsvLayout":
        """Use the line with the lowest ``line_id`` as the header. Finding the id first avoids scanning all the text."""
        (min_line_id,) = lines_df.agg(F.min("line_id")).first()
        if (
            header_row := lines_df.where(col("line_id") == min_line_id)
            .select("line")
            .first()
        ) is None:
            raise ValueError("The CSV input has no header line.")
        return cls(header_row[0])

    @property
    def names(self) -> list[str]:
        """The raw field names from the header."""
        return next(csv.reader([self.header.removeprefix(BYTE_ORDER_MARK)]))

    @property
    def columns(self) -> list[str]:
        """The normalized column names: lowercased, with duplicates suffixed as in ``a``, ``a_1``."""
        columns: list[str] = []
        for name in self.names:
            base_name = name.lower() or "unnamed"
            candidate, suffix = base_name, 0
            while candidate in columns:
                suffix += 1
                candidate = f"{base_name}_{suffix}"
            columns.append(candidate)
        return columns

    def is_record(self) -> Column:
        """Return whether the line is a well-formed, non-header record with the expected field count."""
        line = col("line")
        pattern = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(self.names) - 1}}}+\z"
        return (line != "") & ~self._is_header() & line.rlike(pattern)

    def status(self) -> Column:
        """Classify the line as ``record`` or as one of ``SKIPPED_STATUSES`` or ``INVALID_STATUSES``."""
        line = col("line")
        return (
            when(self.is_record(), RECORD)
            .when(self._is_header(), "header")
            .when(line == "", "empty")
            .when(
                line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
                "wrong_field_count",
            )
            .otherwise("malformed")
        )

    def profile(self, records_df: DataFrame) -> DataFrame:
        """Infer each field's type from all records, and count its missing and present values.

        A field is ``bigint`` if it is always an integer, else ``double`` if every present value is a
        number, else ``string``.
        """
        fields_df = _with_fields(records_df).select(
            posexplode(_FIELDS_COLUMN).alias("index", "field")
        )
        kind_sql = f"""CASE WHEN field IN ({_MISSING_TOKENS_SQL}) THEN 'missing'
                        WHEN {parse_bigint_sql("field")} IS NOT NULL THEN 'integer'
                        WHEN {is_decimal_sql("field")} THEN 'decimal'
                        ELSE 'text' END"""
        kinds_df = fields_df.selectExpr("index", f"{kind_sql} AS kind")
        # Add a placeholder row with a null kind per field, so every field is reported even with no records.
        placeholder_df = create_local_df(
            records_df.sparkSession,
            ((i, None) for i in range(len(self.names))),
            "index int, kind string",
        )
        counts_df = (
            kinds_df.unionByName(placeholder_df)
            .groupBy("index")
            .agg(
                *(
                    count_if(col("kind") == k).alias(k)
                    for k in ("missing", "integer", "decimal", "text")
                )
            )
        )
        return counts_df.selectExpr(
            "index + 1 AS position",
            f"array({', '.join(map(literal, self.names))})[index] AS column_name",
            """CASE WHEN text > 0 THEN 'string' WHEN missing + decimal > 0 THEN 'double' ELSE 'bigint' END
               AS inferred_type""",
            "missing AS missing_count",
            "integer + decimal + text AS present_count",
        )

    def infer_types(
        self, records_df: DataFrame, overrides: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Return each column's type, taken from ``overrides`` if present and inferred otherwise."""
        types = {
            name.lower(): data_type for name, data_type in (overrides or {}).items()
        }
        columns = self.columns
        if not types.keys() >= set(columns):
            for row in self.profile(records_df).collect():
                types.setdefault(columns[row.position - 1], row.inferred_type)
        return {name: types[name] for name in columns}

    def parse(
        self, records_df: DataFrame, types: Mapping[str, str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the passthrough columns in ``keep``, followed by the parsed columns in ``types``.

        Missing tokens and values that cannot be cast become null.
        """
        index = {name: position for position, name in enumerate(self.columns)}
        cast_exprs = [
            f"{_cast_field_sql(f'get({_FIELDS_COLUMN}, {index[n]})', data_type)} AS {quoted(n)}"
            for n, data_type in types.items()
        ]
        return _with_fields(records_df).selectExpr(*map(quoted, keep), *cast_exprs)

    def table(
        self,
        lines_df: DataFrame,
        overrides: Mapping[str, str] | None,
        keep: Sequence[str],
    ) -> DataFrame:
        """Parse the valid records in ``lines_df`` with the types from ``infer_types``, splitting each only once."""
        records_df = _with_fields(lines_df.where(self.is_record())).select(
            *map(quoted, keep), _FIELDS_COLUMN
        )
        if not {name.lower() for name in overrides or ()} >= set(self.columns):
            records_df = stage_table(records_df, "csv-fields")
        return self.parse(records_df, self.infer_types(records_df, overrides), keep)

    def _is_header(self) -> Column:
        if self.removed_headers:
            return lit(False)
        return col("line").isin(self.header, self.header.removeprefix(BYTE_ORDER_MARK))


def parse_lines(
    lines_df: DataFrame,
    overrides: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a DataFrame of CSV lines into typed records."""
    return CsvLayout.of(lines_df).table(lines_df, overrides, keep)


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Add an array column of each well-formed record's fields, if absent. Escaped quotes stay doubled."""
    if _FIELDS_COLUMN in records_df.columns:
        return records_df
    return records_df.withColumn(
        _FIELDS_COLUMN,
        regexp_extract_all(concat("line", lit(",")), lit(_FIELD_CONTENT_PATTERN), 1),
    )


def _cast_field_sql(field: str, data_type: str) -> str:
    if data_type == "bigint":
        return parse_bigint_sql(field)
    if data_type == "double":
        return parse_double_sql(field)
    string_sql = (
        f"""if({field} IN ({_MISSING_TOKENS_SQL}), NULL, replace({field}, '""', '"'))"""
    )
    return (
        string_sql
        if data_type == "string"
        else f"try_cast({string_sql} AS {data_type})"
    )
