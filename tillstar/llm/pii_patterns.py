"""Regex-based detection of structured PII. Every search runs in linear time, even on adversarial input."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}


class Finding(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def well_formed(text: str) -> list[Finding]:
    """Return the leftmost matches of each PII kind that have a valid digit count, ordered by kind and position."""
    findings = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern in _NUMBER_PATTERNS.items():
            matches = pattern.finditer(text)
            accepted = (
                m
                for m in matches
                if kind == "ip" or len(_extract_digits(m[0])) in _DIGIT_COUNTS[kind]
            )
            findings += [Finding(kind, *m.span()) for m in accepted]
    return findings


def find_valid_pii(text: str) -> list[Finding]:
    """Return the :func:`well_formed` matches, excluding IPs with an octet above 255 and cards that fail Luhn."""
    return [
        finding
        for finding in well_formed(text)
        if _is_valid(finding.kind, text[finding.start : finding.end])
    ]


def _find_emails(text: str) -> Iterator[Finding]:
    """Find emails by matching the domain and scanning backwards, which avoids testing every word as a local part."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Finding("email", start, min_start)


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        digits = _extract_digits(value)[::-1]
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        ) % 10 == 0
    return True


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]
