"""Regex detection and validation of standard PII formats: email and IPv4 addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labeled text span covering the code point range [``start``, ``end``)."""

    kind: str
    start: int
    end: int


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if "0" <= character <= "9"]


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_card_number(match: str) -> bool:
    return 16 <= len(digits := _digits(match)) <= 19 and _passes_luhn(digits)


# Maps each kind to (prefilter characters, regex, validator). Every valid match contains a prefilter character.
# The email and IP patterns consume the leading run even when the rest does not match. Otherwise the regex engine
# would retry from each character of the run, which takes quadratic time.
_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda match: "@" in match,
    ),
    "ip": ("0123456789", r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?", _is_ipv4_address),
    "card": ("0123456789", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then by start."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _RULES.items()
        if any(character in text for character in prefilter_chars)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value in any format passes the checksum and range checks for ``kind``.

    These checks cover constraints that token shapes cannot capture.
    """
    digits = _digits(value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    return kind != "ip" or not re.fullmatch("[0-9.]+", value) or _is_ipv4_address(value)
