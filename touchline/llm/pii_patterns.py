"""High-precision regex PII detection. Matches serve as a baseline for the tagger and as its training labels."""

import re
from collections.abc import Iterator

Span = tuple[str, int, int]

PII_KINDS = ("email", "ip", "card", "phone")

# Group 1 captures the match. The fallback branch skips runs in which no match can start, keeping the scan linear.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_DIGITS = "0123456789"
# Some issuers use card numbers this short. Regex detection leaves them to the tagger, which can use their context.
_MIN_CARD_DIGITS = 13


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, ordered by kind, then start."""
    has_digit = any(digit in text for digit in _DIGITS)
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            matches = (match for match in pattern.finditer(text) if match[1])
            yield from (
                (kind, *match.span()) for match in matches if _is_valid(kind, match[1])
            )


def fails_validation(kind: str, value: str) -> bool:
    """Return whether a value matches its kind's pattern but is invalid, such as a card with a bad check digit."""
    match = kind in _PATTERNS and _PATTERNS[kind].fullmatch(value)
    return bool(match and match[1]) and not _is_valid(kind, value, _MIN_CARD_DIGITS)


def _is_valid(kind: str, value: str, min_card_digits: int = 16) -> bool:
    digits = [int(character) for character in value if character in _DIGITS]
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return min_card_digits <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15
