"""Pattern-based detection of direct identifiers (PII): email addresses, IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator

IDENTIFIER_TYPES = ("email", "ip", "card", "phone")

# Every identifier contains one of these characters, so texts without them can be skipped.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchor matches to the start of a run of local-part characters to keep the search linear on very long runs.
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER = re.compile(PREFILTER_PATTERN)


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return ``(type, start, end)`` for each identifier, ordered by type and then start. Offsets are in code points.

    Matches of each type are leftmost and non-overlapping. A match that fails validation is dropped, not truncated.
    """
    if not _PREFILTER.search(text):
        return []
    matches = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        (id_type, *match.span())
        for id_type in IDENTIFIER_TYPES
        for match in matches[id_type]
    ]


def canonicalize(id_type: str, value: str) -> str:
    """Return the canonical form of an identifier, so that formatting variants compare equal."""
    return f"{id_type}:{_extract_digits(value) if id_type in ('card', 'phone') else ' '.join(value.lower().split())}"


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _is_card_number(digits: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn check digit."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
