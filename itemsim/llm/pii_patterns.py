"""Regex detection of fixed-format PII: email addresses, IP addresses, payment cards and phone numbers.

Matches of each kind are leftmost, non-overlapping and found in linear time. Matches that fail validation are dropped.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each match, in code points. Matches of different kinds may overlap."""
    yield from (("email", *span) for span in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain, since a full-address regex is quadratic on long words."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_CHARACTERS))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    reversed_digits = [int(char) for char in reversed(match) if char in digits]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(char in digits for char in match) <= 15
