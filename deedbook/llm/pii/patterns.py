"""PII kinds, regular expressions for their common formats, and validators."""

import ipaddress
import re
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "secret")

# Every PII span, whatever its kind, contains a match for this pattern.
PII_HINT_PATTERN = r"[0-9@]|[\[(]at[\])]"

# A match counts only if group 1 is captured. Consuming partial matches keeps the scan linear.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}
_VALIDATORS = {
    "email": lambda value: True,
    "ip": lambda value: all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
    ),
    "card": lambda value: 14 <= len(_extract_digits(value)) <= 19
    and passes_luhn(_extract_digits(value)),
    "phone": lambda value: 10 <= len(_extract_digits(value)) <= 15,
}


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches. Invalid ones are dropped, not retried."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and _VALIDATORS[kind](match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value predicted by the tagger passes the sanity checks for its kind."""
    match kind:
        case "email":
            return bool(re.search(r"\w(@| ?[\[(]at[\])] ?)\w", value))
        case "ip":
            return bool(_extract_digits(value)) and _is_address(value)
        case "national_id":
            return len(_extract_digits(value)) == 9 and not value.isdigit()
        case "secret":
            return (
                len(value) >= 12
                and " " not in value
                and 0 < len(_extract_digits(value)) < len(value)
            )
    return _VALIDATORS[kind](value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
