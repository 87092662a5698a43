"""Detect structured PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PII_PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchoring to the start of a run of local-part characters finds the same matches without rescanning long runs.
_NEXT_EMAIL = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile("[^0-9]")


class Span(NamedTuple):
    """A range of text from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NON_DIGIT.sub("", text)


def _find_emails(text: str) -> Iterator[re.Match]:
    pos, last_at_sign = 0, text.rfind("@")
    while pos < last_at_sign and (
        match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos)
    ):
        yield match
        pos = match.end()


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = extract_digits(match[0])
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(extract_digits(match[0])) <= 15


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by start, then ``PII_KINDS``.

    IP octets must be at most 255, card numbers must have 14 to 19 digits and pass the Luhn check, and phone numbers
    must have a plus sign and 10 to 15 digits. Spans of different kinds may overlap.
    """
    matches_by_kind = (
        _find_emails(text),
        filter(_is_ip, _IP.finditer(text)),
        filter(_is_card, _CARD.finditer(text)),
        filter(_is_phone, _PHONE.finditer(text)),
    )
    spans = [
        Span(kind, *match.span())
        for kind, matches in zip(PII_KINDS, matches_by_kind)
        for match in matches
    ]
    return sorted(spans, key=lambda span: span.start)
