"""Detects PII in standard formats in linear time, using regular expressions and validation."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
# A match that fails at the start of a number also fails inside it, so the lookbehind skips retries.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")


class Span(NamedTuple):
    """A PII span in code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part to avoid rescanning long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_valid_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def find_card_candidates(text: str) -> Iterator[Span]:
    """Yield runs of 13 to 19 digits as possible card numbers, without validating the checksum."""
    for match in _DIGIT_GROUPS.finditer(text):
        if 13 <= len(_DIGIT.findall(match[0])) <= 19:
            yield Span("card", *match.span())


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start."""
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        spans += (
            Span("ip", *m.span()) for m in _IP.finditer(text) if _is_valid_ipv4(m[0])
        )
        spans += (
            span
            for span in find_card_candidates(text)
            if passes_luhn(text[span.start : span.end])
        )
        phones = (
            m for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15
        )
        spans += (Span("phone", *match.span()) for match in phones)
    return spans
