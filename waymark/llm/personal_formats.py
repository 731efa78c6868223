"""PII formats: how each is detected, validated and mapped to another valid value of the same kind.

A format splits a value into components, each with a finite domain, and passes them to a ``Permute`` function. The
components ignore spacing, separators and case, so a value maps consistently however it is formatted.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from string import ascii_lowercase, digits
from typing import NamedTuple

Permute = Callable[[str, Sequence, Sequence[Sequence]], list]

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(_MONTHS + [name[:3] for name in _MONTHS])
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial values of a US Social Security number.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Area code, exchange and line number of a North American phone number.
_NANP_FIELDS = (range(200, 1000), range(200, 1000), range(10_000))


class PiiFormat(NamedTuple):
    """A PII pattern whose ``rewrite`` returns the replacement for a match, or ``None`` if it fails validation."""

    kind: str
    pattern: str
    rewrite: Callable[[re.Match, Permute], str | None]


def _normalize_alphanumerics(text: str) -> str:
    return "".join(filter(str.isalnum, text)).lower()


def _replace_alphanumerics(text: str, replacements: Iterable[str]) -> str:
    """Replace the letters and digits of ``text`` in order, preserving case and separators."""
    chars = iter(replacements)
    return "".join(
        next(chars).upper() if old.isupper() else next(chars) if old.isalnum() else old
        for old in text
    )


def _permute_alphanumerics(chars: str, tweak: str, permute: Permute) -> str:
    """Apply ``permute`` to the string, mapping digits to digits and letters to letters."""
    return "".join(
        permute(
            tweak,
            chars,
            [digits if char.isdigit() else ascii_lowercase for char in chars],
        )
    )


def _replace_groups(match: re.Match, replacements: dict) -> str:
    text = match[0]
    for group in sorted(replacements, key=match.start, reverse=True):
        start, end = (offset - match.start() for offset in match.span(group))
        text = text[:start] + replacements[group] + text[end:]
    return text


def _permute_numeric_fields(
    match: re.Match, tweak: str, domains: Sequence[Sequence[int]], permute: Permute
) -> str | None:
    numbers = [int(field) for field in match.groups()]
    if not all(number in domain for number, domain in zip(numbers, domains)):
        return None
    permuted = enumerate(permute(tweak, numbers, domains), 1)
    return _replace_groups(
        match,
        {group: str(number).zfill(len(match[group])) for group, number in permuted},
    )


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(payload[::-1])
        )
        % 10
    )


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"


def _rewrite_email(match: re.Match, permute: Permute) -> str:
    local_part, domain = match[0].split("@")
    return f"{_replace_alphanumerics(local_part, _permute_alphanumerics(_normalize_alphanumerics(local_part), f'email {domain.lower()}', permute))}@{domain}"


def _rewrite_iban(match: re.Match, permute: Permute) -> str | None:
    iban = _normalize_alphanumerics(match[0])
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if not 15 <= len(iban) <= 34 or check_digits != _iban_check_digits(
        country, account
    ):
        return None
    account = _permute_alphanumerics(account, f"iban {country}", permute)
    return _replace_alphanumerics(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _rewrite_card(match: re.Match, permute: Permute) -> str | None:
    number = _normalize_alphanumerics(match[0])
    if number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + _permute_alphanumerics(
        number[1:-1], f"card {number[0]}", permute
    )
    return _replace_alphanumerics(match[0], payload + _luhn_check_digit(payload))


def _rewrite_ssn(match: re.Match, permute: Permute) -> str | None:
    return _permute_numeric_fields(match, "ssn", _SSN_FIELDS, permute)


def _rewrite_nanp_phone(match: re.Match, permute: Permute) -> str | None:
    return _permute_numeric_fields(match, "phone", _NANP_FIELDS, permute)


def _rewrite_international_phone(match: re.Match, permute: Permute) -> str:
    number = _normalize_alphanumerics(match[0])
    return _replace_alphanumerics(
        match[0],
        number[:2] + _permute_alphanumerics(number[2:], f"phone {number[:2]}", permute),
    )


def _rewrite_ipv4(match: re.Match, permute: Permute) -> str | None:
    return _permute_numeric_fields(
        match,
        "ip",
        [_OCTETS_BY_DIGITS[len(octet)] for octet in match.groups()],
        permute,
    )


def _rewrite_date(match: re.Match, permute: Permute) -> str | None:
    month, day = match["month"], match["day"]
    month_number = (
        int(month)
        if month.isdigit()
        else [name[:3] for name in _MONTHS].index(month[:3]) + 1
    )
    try:
        original = date(int(match["year"]), month_number, int(day))
    except ValueError:
        return None
    permuted = date.fromordinal(
        *permute("date", [original.toordinal()], [_DATE_ORDINALS])
    )
    if month.isdigit():
        width = min(len(month), len(day))
        month = str(permuted.month).zfill(width)
    else:
        width = 2 if day.startswith("0") else 1
        month = _MONTHS[permuted.month - 1][: None if month in _MONTHS else 3]
    return _replace_groups(
        match,
        {
            "year": str(permuted.year),
            "month": month,
            "day": str(permuted.day).zfill(width),
        },
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_END = r"(?![A-Za-z\d])"

# If several formats match at the same position, the first valid one is used. Every pattern has a bounded match length.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z\d][\w.%+'-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    PiiFormat(
        "iban",
        rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2,7}}(?: ?[A-Z\d]{{1,3}})?{_END}",
        _rewrite_iban,
    ),
    PiiFormat("iban", rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2,7}}{_END}", _rewrite_iban),
    PiiFormat("card", rf"(?<!\d\.)[2-6]\d{{12,18}}{_END}", _rewrite_card),
    PiiFormat(
        "card",
        rf"[2-6]\d{{3}}(?:(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_END}",
        _rewrite_card,
    ),
    PiiFormat("ssn", rf"(?<!\d-)(\d{{3}})-(\d\d)-(\d{{4}})(?!-\d){_END}", _rewrite_ssn),
    PiiFormat(
        "phone",
        rf"\+1[ .-]?\(?(\d{{3}})\)?[ .-]?(\d{{3}})[ .-]?(\d{{4}}){_END}",
        _rewrite_nanp_phone,
    ),
    PiiFormat(
        "phone",
        rf"\(?(\d{{3}})(?:\) ?|[.-])(\d{{3}})[ .-](\d{{4}}){_END}",
        _rewrite_nanp_phone,
    ),
    PiiFormat(
        "phone",
        rf"\+[1-9](?:[ ().-]{{0,2}}\d){{7,14}}{_END}",
        _rewrite_international_phone,
    ),
    PiiFormat(
        "ip",
        rf"(?<!\d\.)(\d{{1,3}})\.(\d{{1,3}})\.(\d{{1,3}})\.(\d{{1,3}})(?!\.\d){_END}",
        _rewrite_ipv4,
    ),
    PiiFormat(
        "date", rf"{_YEAR}[-/](?P<month>\d\d)[-/](?P<day>\d\d)(?!\d)", _rewrite_date
    ),
    PiiFormat(
        "date", rf"(?<!\d\.){_DAY}\.(?P<month>\d\d?)\.{_YEAR}{_END}", _rewrite_date
    ),
    PiiFormat("date", rf"(?P<month>\d\d?)/{_DAY}/{_YEAR}{_END}", _rewrite_date),
    PiiFormat("date", rf"{_DAY}/(?P<month>\d\d?)/{_YEAR}{_END}", _rewrite_date),
    PiiFormat(
        "date", rf"{_DAY} (?P<month>{_MONTH_PATTERN}) {_YEAR}{_END}", _rewrite_date
    ),
    PiiFormat(
        "date", rf"(?P<month>{_MONTH_PATTERN}) {_DAY}, {_YEAR}{_END}", _rewrite_date
    ),
)
