"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import ipaddress
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from flatworth.llm.identifiers import find_identifiers
from tests.llm.support import documents

TERM_PATTERN = r"[0-9A-Za-z\x80-\U0010ffff]+"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_identifiers(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "+1",
    "_",
    "-",
    " ",
    "0",
    "25",
    "256",
    "1.2.3",
    "4111 1111",
    "(555)",
    "٣",
    "é",
]


@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111-1111-1111-1111", "x@y.z"]), max_size=25
    ).map("".join)
)
@settings(max_examples=1500, deadline=None)
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_identifiers(text)


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} @ {'1' * 500_000} {'0' * 9000}{ipaddress.IPv4Address(1)}"
    assert [kind for kind, *_ in find_identifiers(text)] == ["ip"]
