"""Normalize strings and replace missing values with either a marker or null."""

from flatworth.functions.sqltext import literal

# The characters with the Unicode White_Space property, in code point order.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that represent a missing value, and the marker that can replace them.
MISSING_TOKENS = ("nan", "none", "null", "")
MISSING_MARKER = "missing"

_MISSING_TOKENS_SQL = ", ".join(map(literal, MISSING_TOKENS))


def normalize_sql(text: str) -> str:
    """Build SQL that trims and lowercases ``text``, preserving inner whitespace and accents."""
    return f"lower(btrim({text}, {literal(WHITESPACE)}))"


def mark_missing_sql(text: str) -> str:
    """Build SQL that replaces null and exact missing-value tokens with the marker, and normalizes other values.

    Matching happens before normalization, so ``' NULL '`` becomes ``'null'``. The result is never null.
    """
    is_missing = f"{text} IS NULL OR {text} IN ({_MISSING_TOKENS_SQL})"
    return f"if({is_missing}, {literal(MISSING_MARKER)}, {normalize_sql(text)})"


def nullify_missing_sql(normalized: str) -> str:
    """Build SQL that replaces missing-value tokens with null. The input must already be normalized."""
    return f"if({normalized} IN ({_MISSING_TOKENS_SQL}), NULL, {normalized})"
