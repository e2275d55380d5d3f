"""Detection, validation and format-preserving pseudonymization for each kind of PII.

Each value is encoded as its index among all valid values of its kind, ignoring separators. The
index is permuted and decoded into the original format, with recomputed check digits.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

Permute = Callable[[str, int, int], int]
"""Maps a tweak, an index and a domain size to the permuted index."""

# Years outside this range are more likely to be unrelated numbers than personal dates.
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Valid area, group and serial numbers of a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_DIGIT = re.compile("[0-9]")


@dataclass(frozen=True)
class Format:
    """A PII format. `rewrite` returns the pseudonym for a match, or None if it fails validation."""

    kind: str
    pattern: re.Pattern[str]
    rewrite: Callable[[re.Match[str], Permute], str | None]


def _pseudonymize_email(match: re.Match[str], permute: Permute) -> str:
    """Pseudonymize an email, preserving character classes, case and the top-level domain."""
    address, _, tld = match[0].rpartition(".")
    alphabets = [_alphabet(character) for character in address]
    lowercased = [c.lower() if c.isascii() else c for c in address]
    permuted = _permute_parts(lowercased, alphabets, permute, "email")
    case_restored = (
        new.upper() if "A" <= old <= "Z" else new for old, new in zip(address, permuted)
    )
    return f"{''.join(case_restored)}.{tld}"


def _pseudonymize_card(match: re.Match[str], permute: Permute) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the major industry identifier)."""
    digits = _extract_digits(match[0])
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(digits[1:-1], permute, f"card {digits[0]}")
    return _replace_digits(match[0], payload + _luhn_digit(payload))


def _pseudonymize_iban(match: re.Match[str], permute: Permute) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and the letters of the bank code."""
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    if _iban_check_digits(country, account) != check_digits or not _extract_digits(
        account
    ):
        return None
    account = _replace_digits(
        account, _permute_digits(_extract_digits(account), permute, f"iban {country}")
    )
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(match: re.Match[str], permute: Permute) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in domain for part, domain in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *_permute_parts(parts, _SSN_PARTS, permute, "ssn")
    )


def _pseudonymize_phone(match: re.Match[str], permute: Permute) -> str:
    """Pseudonymize only the `number` group, so it maps the same with or without a leading +1."""
    prefix = match[0].removesuffix(match["number"])
    number = match["number"]
    return prefix + _replace_digits(
        number, _permute_digits(_extract_digits(number), permute, "phone")
    )


def _pseudonymize_ipv4(match: re.Match[str], permute: Permute) -> str | None:
    raw_octets = match[0].split(".")
    octets = [int(raw) for raw in raw_octets]
    domains = [_OCTETS[len(raw)] for raw in raw_octets]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, _permute_parts(octets, domains, permute, "ipv4")))


def _date_format(pattern: str, template: str) -> Format:
    """Build a date `Format`. A given date maps to the same pseudonym in every format."""

    def pseudonymize_date(match: re.Match[str], permute: Permute) -> str | None:
        month = (
            int(match["m"]) if match["m"].isdigit() else _MONTHS.index(match["m"]) + 1
        )
        try:
            day_index = _DAYS.index(
                date(int(match["y"]), month, int(match["d"])).toordinal()
            )
        except ValueError:
            return None
        day = date.fromordinal(_DAYS[permute("date", day_index, len(_DAYS))])
        return template.format(
            y=day.year, m=day.month, d=day.day, month=_MONTHS[day.month - 1]
        )

    field_patterns = {
        "y": r"(?P<y>\d{4})",
        "m": r"(?P<m>\d\d?)",
        "d": r"(?P<d>\d\d?)",
        "month": f"(?P<m>{'|'.join(_MONTHS)})",
    }
    return Format(
        "date",
        _compile_with_boundaries(pattern.format(**field_patterns), r"T\d\d:"),
        pseudonymize_date,
    )


def _compile_with_boundaries(
    pattern: str, allowed_suffix: str = "$"
) -> re.Pattern[str]:
    """Compile `pattern` with word and number boundaries, allowing `allowed_suffix` to follow."""
    before = r"(?<!\w)(?<!\d[./-])"
    after = rf"(?:(?!\w|[.-]\d)|(?={allowed_suffix}))"
    return re.compile(f"{before}(?:{pattern}){after}", re.ASCII)


def _permute_parts(
    parts: Sequence, domains: Sequence[Sequence], permute: Permute, tweak: str
):
    """Permute `parts` as one mixed-radix number, where `domains` lists each part's valid values."""
    index = 0
    for part, domain in zip(parts, domains):
        index = index * len(domain) + domain.index(part)
    index = permute(tweak, index, math.prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        index, digit = divmod(index, len(domain))
        permuted.append(domain[digit])
    return permuted[::-1]


def _permute_digits(digits: str, permute: Permute, tweak: str) -> str:
    return str(permute(tweak, int(digits), 10 ** len(digits))).zfill(len(digits))


def _alphabet(character: str) -> str:
    if character in string.ascii_letters:
        return string.ascii_lowercase
    return string.digits if character in string.digits else character


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _replace_digits(template: str, digits: str) -> str:
    replacements = iter(digits)
    return _DIGIT.sub(lambda _: next(replacements), template)


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{98 - int(number) * 100 % 97:02}"


_EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24}"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
_CARD = r"[1-9]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]|\+1)?(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4})"
)
_INTERNATIONAL_PHONE = r"\+(?:1|7|[2-9]\d)(?P<number>(?:[ .()-]{0,2}\d){6,13})"

FORMATS = (
    Format("email", re.compile(_EMAIL), _pseudonymize_email),
    Format("iban", _compile_with_boundaries(_IBAN), _pseudonymize_iban),
    Format("card", _compile_with_boundaries(_CARD), _pseudonymize_card),
    Format("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    Format(
        "ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    _date_format("{y}-{m}-{d}", "{y}-{m:02}-{d:02}"),
    _date_format(r"{d}\.{m}\.{y}", "{d:02}.{m:02}.{y}"),
    _date_format("{m}/{d}/{y}", "{m:02}/{d:02}/{y}"),
    _date_format("{month} {d}, {y}", "{month} {d}, {y}"),
    _date_format("{d} {month} {y}", "{d} {month} {y}"),
    Format(
        "phone", _compile_with_boundaries(_NORTH_AMERICAN_PHONE), _pseudonymize_phone
    ),
    Format(
        "phone", _compile_with_boundaries(_INTERNATIONAL_PHONE), _pseudonymize_phone
    ),
)
"""Formats in priority order. When valid matches overlap, the earlier format takes precedence."""
