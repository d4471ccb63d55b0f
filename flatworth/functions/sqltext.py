"""Render identifiers and literals as Spark SQL strings.

Rules that apply to every column of a wide table are written as SQL strings and passed to ``selectExpr``
in one call. Building them from ``Column`` objects costs several JVM calls per operator and column.
"""

import math


def quoted(name: str) -> str:
    """Quote a column name, so that dots, spaces and leading digits are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Render a value as a lossless SQL literal: integers as bigint, floats as double."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, int):
        return f"{value}L"
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
