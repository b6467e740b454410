"""Detection patterns, validation and format-preserving permutations for each PII type.

Each format's handler takes the matched text and returns its pseudonym, or None if the value is invalid.
"""

import bisect
import functools
import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from itertools import batched, combinations
from typing import NamedTuple

from airlens.llm.feistel import FeistelCipher

_DIGITS = string.digits
# Leading digits of international card schemes. National schemes also use others, always in 16-digit numbers.
_CARD_FIRST_DIGITS = "23456"
# Standard digit groupings for card numbers.
_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
# Valid area numbers for US social security numbers.
_SSN_AREAS = [area for area in range(1, 900) if area != 666]
# Valid IPv4 octet values by digit count.
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_YEARS = range(1900, 2100)
# Unordered pairs of numbers that are valid as both month and day, split into unequal and equal pairs.
_UNEQUAL_PAIRS = list(combinations(range(1, 13), 2))
_EQUAL_PAIRS = [(number, number) for number in range(1, 13)]
# Special characters that are interchangeable within a secret. None of them is a value delimiter.
_SPECIAL_CHARS = "!#$%*?@^~"
# Longer values are permuted in blocks of this many characters to keep the runtime linear.
_BLOCK_CHARS = 1024
# English month names.
_MONTHS = "January February March April May June July August September October November December".split()
# Boundary lookarounds that reject numbers inside a word, a decimal fraction or a longer dotted number.
_OPENS = r"(?<!\w)(?<!\d\.)"
_CLOSES = r"(?!\w|\.\d)"


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(value)
    has_valid_prefix = digits[0] in _CARD_FIRST_DIGITS or (
        len(digits) == 16 and digits[0] != "0"
    )
    if not has_valid_prefix or digits[-1] != _luhn_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], cipher, f"card{digits[0]}")
    return _replace_digits(value, payload + _luhn_digit(payload))


def _luhn_digit(payload: str) -> str:
    digit_sums = (
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(digit_sums) % 10)


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if len(compact) < 15 or compact[2:4] != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, cipher, f"iban{country}")
    characters = iter(country + _iban_check_digits(country, account) + account)
    return "".join(
        " " if original_char == " " else next(characters) for original_char in value
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    alphabets = [_SSN_AREAS, range(1, 100), range(1, 10_000)]
    if not all(part in alphabet for part, alphabet in zip(parts, alphabets)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_symbols(parts, alphabets, "ssn")
    )


def _permute_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a phone number, preserving its country code.

    North American area codes and exchanges that start with 2-9 keep a leading digit in that range.
    """
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    if value.startswith("+") and not (digits[0] == "1" and len(digits) == 11):
        return _replace_digits(
            value,
            digits[:3] + _permute_characters(digits[3:], cipher, f"phone{digits[:3]}"),
        )
    prefix = digits[:-10]
    national_number = digits[-10:]
    alphabets = [_DIGITS] * 10
    for index in (0, 3):
        alphabets[index] = _DIGITS[2:] if national_number[index] >= "2" else _DIGITS[:2]
    return _replace_digits(
        value, [*prefix, *cipher.permute_symbols(national_number, alphabets, "phone")]
    )


def _permute_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = value.split(".")
    alphabets = [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    if not all(int(octet) in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(
        map(str, cipher.permute_symbols(list(map(int, octets)), alphabets, "ipv4"))
    )


def _permute_ipv6(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv6 address, preserving its first digit. Only public addresses (leading 2 or 3) are detected."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    alphabets = [
        ":" if character == ":" else "0123456789abcdef" for character in value[1:]
    ]
    permuted = value[0] + "".join(
        cipher.permute_symbols(value[1:].lower(), alphabets, "ipv6")
    )
    return permuted.upper() if value.isupper() else permuted


def _permute_numeric_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a numeric date, preserving its format.

    Dotted dates are day-first. Slash-separated dates ending in a year are month-first unless the first field exceeds 12.
    """
    if value[:4].isdigit():
        date_format = f"%Y{value[4]}%m{value[4]}%d"
    elif "." in value:
        date_format = "%d.%m.%Y"
    else:
        date_format = "%d/%m/%Y" if int(value.partition("/")[0]) > 12 else "%m/%d/%Y"
    raw_fields = re.findall(r"\d+", value)
    fields = dict(zip(re.findall("[Ymd]", date_format), map(int, raw_fields)))
    try:
        day = date(fields["Y"], fields["m"], fields["d"])
    except ValueError:
        return None
    padded = _permute_day(day, cipher).strftime(date_format)
    return padded if min(map(len, raw_fields)) > 1 else re.sub(r"\b0", "", padded)


def _permute_textual_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date with a month name, preserving the full or abbreviated month style and ordinal day notation."""
    (day_of_month, year), month = (
        map(int, re.findall(r"\d+", value)),
        re.search("[A-Z][a-z]+", value)[0],
    )
    try:
        day = date(
            year, [name[:3] for name in _MONTHS].index(month[:3]) + 1, day_of_month
        )
    except ValueError:
        return None
    day = _permute_day(day, cipher)
    new_month = _MONTHS[day.month - 1]
    numbers = iter([day.day, day.year])
    ordinal_suffix = {1: "st", 2: "nd", 3: "rd"}.get(
        day.day if day.day < 20 else day.day % 10, "th"
    )
    with_new_month = value.replace(
        month, new_month if month in _MONTHS and "." not in value else new_month[:3]
    )
    return re.sub(
        r"\d+([a-z]*)",
        lambda match: f"{next(numbers)}{ordinal_suffix if match[1] else ''}",
        with_new_month,
    )


def _permute_day(day: date, cipher: FeistelCipher) -> date:
    """Permute a date, preserving whether its day/month order is ambiguous.

    Dates after the 12th of a month are unambiguous and map only to each other. For the rest, day and month are permuted
    as an unordered pair, so ``03/04/1984`` gets the correct pseudonym under either interpretation.
    """
    if day.day > 12:
        unambiguous_dates = _unambiguous_dates()
        return unambiguous_dates[
            cipher.permute(
                bisect.bisect_left(unambiguous_dates, day),
                len(unambiguous_dates),
                "date",
            )
        ]
    pair = tuple(sorted([day.month, day.day]))
    pairs = _EQUAL_PAIRS if day.month == day.day else _UNEQUAL_PAIRS
    year, pair = cipher.permute_symbols([day.year, pair], [_YEARS, pairs], "date")
    return date(year, *(pair if day.month < day.day else reversed(pair)))


@functools.cache
def _unambiguous_dates() -> list[date]:
    days = map(
        date.fromordinal,
        range(
            date(_YEARS.start, 1, 1).toordinal(), date(_YEARS.stop, 1, 1).toordinal()
        ),
    )
    return [day for day in days if day.day > 12]


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    """Permute an email address, preserving its top-level domain. Addresses that share a domain still share one."""
    mailbox, _, domain = value.partition("@")
    domain_name, _, tld = domain.rpartition(".")
    mailbox = _permute_characters(mailbox, cipher, "mailbox")
    return f"{mailbox}@{_permute_characters(domain_name, cipher, 'domain')}.{tld}"


def _permute_secret(value: str, cipher: FeistelCipher) -> str:
    blocks = enumerate(map("".join, batched(value, _BLOCK_CHARS)))
    return "".join(
        _permute_characters(block, cipher, f"secret{index or ''}", _get_secret_alphabet)
        for index, block in blocks
    )


@functools.cache
def _get_alphabet(character: str) -> str:
    """Return the substitution alphabet for a character.

    Letters and digits map within their Unicode category and block of 128 code points. Others map to themselves.
    """
    if not character.isalnum():
        return character
    block = (chr(ord(character) // 128 * 128 + offset) for offset in range(128))
    return "".join(
        candidate
        for candidate in block
        if unicodedata.category(candidate) == unicodedata.category(character)
    )


@functools.cache
def _get_secret_alphabet(character: str) -> str:
    """Return a substitution alphabet that keeps hex digits and special characters within their own classes."""
    if character in _SPECIAL_CHARS:
        return _SPECIAL_CHARS
    is_hex = character in string.hexdigits
    return "".join(
        candidate
        for candidate in _get_alphabet(character)
        if (candidate in string.hexdigits) == is_hex
    )


def _permute_characters(
    text: str,
    cipher: FeistelCipher,
    tweak: str,
    alphabet_fn: Callable[[str], str] = _get_alphabet,
) -> str:
    return "".join(cipher.permute_symbols(text, list(map(alphabet_fn, text)), tweak))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: Iterable[str]) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


class PiiFormat(NamedTuple):
    """A PII type with its regex and handler. ``pattern`` captures the value in a match's only participating group."""

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[str, FeistelCipher], str | None]


def _compile_number_pattern(pattern: str) -> re.Pattern:
    return re.compile(f"{_OPENS}({pattern}){_CLOSES}", re.ASCII)


_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = (
    rf"(?:{'|'.join(_MONTHS)}|(?:Sept|{'|'.join(name[:3] for name in _MONTHS)})\.?)"
)
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_SECRET_LABEL_PATTERN = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)["']? {0,8}[=:] {0,8}"""
# Prefixes that identify an unlabelled key: the published prefixes of cloud, code-hosting, chat and payment
# services, and the scheme of an HTTP Authorization header.
_KEY_PREFIX_PATTERN = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|Bearer )"
# A signed JWT has additional dot-separated segments.
_KEY_PATTERN = r"[\w+/-]{16,}(?:\.[\w+/-]{8,})*"
# A labelled value ends at its closing quote or, if unquoted, at whitespace, another label or the next URL parameter.
_QUOTED_VALUE_PATTERN = "|".join(
    rf"{quote}((?:[^{quote}\\]|\\.){{4,}}+){quote}" for quote in "\"'"
)
_UNQUOTED_VALUE_PATTERN = rf"""(?:["'](?![^"']{{0,3}}["'])|(?!["']))((?:(?!{_SECRET_LABEL_PATTERN}|&\w{{1,64}}=)\S){{8,}}+)"""
# False positives for secrets: ordinary prose after a label, a function call, a label followed by another label,
# and key prefixes used as ordinary words. None of them has a digit in its first word.
_FALSE_POSITIVE_PATTERN = "|".join(
    [
        r"(?i:token|secret): [A-Za-z][a-z]*,? \w",
        rf"{_SECRET_LABEL_PATTERN}[^\W\d]{{1,7}}[.,;:)]+(?!\S)",
        rf"{_SECRET_LABEL_PATTERN}[A-Za-z_.]{{1,256}}\((?:[^)]{{0,256}}\)|$)",
        rf"{_SECRET_LABEL_PATTERN}[A-Za-z_-]{{0,64}}{_SECRET_LABEL_PATTERN}",
        r"(?<!: )(?<![\"'=:])Bearer [A-Za-z][a-z-]*+(?![\w+/-]|\.\w)",
        r"ASIAN?[-/_][A-Za-z/_-]{0,256}+(?![\w+])",
    ]
)
_LABELLED_SECRET_PATTERN = f"(?={_SECRET_LABEL_PATTERN})(?!{_FALSE_POSITIVE_PATTERN}){_SECRET_LABEL_PATTERN}(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})"
_PREFIXED_SECRET_PATTERN = rf"\b(?={_KEY_PREFIX_PATTERN})(?!{_FALSE_POSITIVE_PATTERN}){_KEY_PREFIX_PATTERN}({_KEY_PATTERN})"
# Every PII value contains or follows a match, so most lines of prose can be skipped. The regex is Arrow-compatible.
PII_PREFILTER_PATTERN = re.compile(
    f"[0-9@]|{_SECRET_LABEL_PATTERN}|{_KEY_PREFIX_PATTERN}"
)
# Earlier formats take precedence when matches overlap. No pattern spans multiple lines.
PII_FORMATS = (
    PiiFormat(
        "secret", re.compile(r"://[^\s/:@]*+:([^\s/]+)@(?=[\w\[])"), _permute_secret
    ),
    PiiFormat("secret", re.compile(_LABELLED_SECRET_PATTERN), _permute_secret),
    PiiFormat(
        "secret", re.compile(_PREFIXED_SECRET_PATTERN, re.ASCII), _permute_secret
    ),
    PiiFormat(
        "email",
        re.compile(
            r"(?<![\w%+-])([\w%+-][\w.%+-]{0,127}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"
        ),
        _permute_email,
    ),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _permute_iban,
    ),
    PiiFormat(
        "ipv6",
        _compile_number_pattern(r"[23][\da-fA-F]{3}(?::{1,2}[\da-fA-F]{1,4}){2,7}"),
        _permute_ipv6,
    ),
    PiiFormat(
        "card", _compile_number_pattern(rf"(?<!\+)(?:{_CARD_PATTERN})"), _permute_card
    ),
    PiiFormat(
        "ipv4",
        _compile_number_pattern(r"(?<!\+)\d{1,3}(?:\.\d{1,3}){3}"),
        _permute_ipv4,
    ),
    PiiFormat(
        "ssn",
        _compile_number_pattern(r"(?<![-+])\d{3}-\d\d-\d{4}(?!-\d)"),
        _permute_ssn,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(
            rf"{_YEAR_PATTERN}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:/\d\d?/|\.\d\d?\.){_YEAR_PATTERN}"
        ),
        _permute_numeric_date,
    ),
    PiiFormat(
        "date",
        re.compile(rf"{_OPENS}({_YEAR_PATTERN}-\d\d-\d\d)T\d\d", re.ASCII),
        _permute_numeric_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(
            f"(?:{_MONTH_PATTERN} {_DAY_PATTERN}|{_DAY_PATTERN} (?:of )?{_MONTH_PATTERN}),? {_YEAR_PATTERN}"
        ),
        _permute_textual_date,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        _permute_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"),
        _permute_phone,
    ),
)
