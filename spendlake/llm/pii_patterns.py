"""Rule-based PII detection using regexes and validators."""

from __future__ import annotations

import re

Span = tuple[str, int, int]
"""A (kind, start, end) tuple. Offsets are in code points and the end is exclusive."""

BASE_KINDS = ("email", "ip", "card", "phone")
_DIGIT = re.compile("[0-9]")
# If a match fails at the start of a character run, it also fails later in that run. The second alternative
# consumes the whole run, which keeps the search linear in the text length.
_EMAIL = re.compile(
    r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
_IP = re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+")
_CARD = re.compile(r"([0-9](?:[ -]?[0-9])+)")
_PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")


def base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""
    matchers = [("email", _EMAIL, bool)] if "@" in text else []
    if _DIGIT.search(text):
        matchers += [
            ("ip", _IP, _is_ip_address),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in matchers
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]
    return sorted(spans, key=lambda span: span[1])


def digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    number = digits(text)
    luhn_terms = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(number))
    )
    return (
        14 <= len(number) <= 19
        and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 10 <= len(digits(text)) <= 15
