"""PII formats: detection patterns, validation and format-preserving substitution.

Each replacer takes a match and returns the replacement for its `value` group, or None if the match
fails validation. Values are normalized before substitution, so `4111 1111 1111 1111` and
`4111111111111111`, or `2020-01-05` and `January 5, 2020`, map to equivalent pseudonyms.
"""

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_uppercase, digits
from typing import NamedTuple

from apptally.llm.feistel import SubstitutionCipher

# Only dates in this range are replaced, and their replacements fall in the same range.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US Social Security number.
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_HEX_DIGITS = "0123456789abcdef"
# Longer values are permuted in chunks of this many characters.
_CHUNK_LENGTH = 64


def _fill_template(
    template: str, is_slot: Callable[[str], bool], characters: Iterable[str]
) -> str:
    """Fill the slots of `template` with `characters`, preserving its uppercase positions."""
    replacements, filled = iter(characters), []
    for old_char in template:
        new_char = next(replacements) if is_slot(old_char) else old_char
        filled.append(new_char.upper() if old_char.isupper() else new_char)
    return "".join(filled)


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_case_reversible_alnum(character: str) -> bool:
    """Check for a letter or digit whose case conversion round-trips, unlike the German sharp s."""
    other_case = character.swapcase()
    is_reversible = len(other_case) == 1 and other_case.swapcase() == character
    return (
        character.isalnum()
        and is_reversible
        and character.lower() in (character, other_case)
    )


def _get_alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block, e.g. a to z."""
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    category = unicodedata.category(character)
    return "".join(
        c
        for c in block
        if unicodedata.category(c) == category and _is_case_reversible_alnum(c)
    )


def _substitute_alphanumerics(
    text: str,
    tweak: str,
    substitute: SubstitutionCipher,
    get_alphabet: Callable[[str], str] = _get_alphabet,
) -> str:
    """Permute the letters and digits of `text` case-insensitively, preserving other characters."""
    plaintext = [
        character.lower() for character in text if _is_case_reversible_alnum(character)
    ]
    alphabets = {character: get_alphabet(character) for character in set(plaintext)}
    replaced = []
    for start in range(0, len(plaintext), _CHUNK_LENGTH):
        chunk = plaintext[start : start + _CHUNK_LENGTH]
        replaced += substitute.symbols(
            f"{tweak}{start}", chunk, [*map(alphabets.get, chunk)]
        )
    return _fill_template(text, _is_case_reversible_alnum, replaced)


def _replace_email(match: re.Match, substitute: SubstitutionCipher) -> str:
    return _substitute_alphanumerics(match["value"], "email", substitute)


def _replace_secret(match: re.Match, substitute: SubstitutionCipher) -> str:
    return _substitute_alphanumerics(match["value"], "secret", substitute)


def _replace_hex_key(match: re.Match, substitute: SubstitutionCipher) -> str | None:
    value = match["value"]
    if value.isdigit() or value.isalpha():
        return None
    while True:
        value = _substitute_alphanumerics(
            value, "hex", substitute, lambda _: _HEX_DIGITS
        )
        if not (value.isdigit() or value.isalpha()):
            return value.upper() if match["value"].isupper() else value.lower()


def _replace_phone(match: re.Match, substitute: SubstitutionCipher) -> str:
    return _substitute_alphanumerics(match["value"], "phone", substitute)


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _replace_card_number(match: re.Match, substitute: SubstitutionCipher) -> str | None:
    """Replace a card number, preserving its Luhn remainder.

    A 16-digit number that fails the Luhn check may be a mistyped card, so it is replaced too.
    """
    number = _extract_digits(match["value"])
    remainder = luhn_remainder(number)
    if remainder and len(number) != 16:
        return None
    payload = _substitute_alphanumerics(number[:-1], f"card{remainder}:", substitute)
    check_digit = (remainder - luhn_remainder(payload + "0")) % 10
    return _fill_template(match["value"], str.isdigit, f"{payload}{check_digit}")


def iban_check_digits(country: str, account: str) -> str:
    as_number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - as_number % 97:02}"


def _replace_iban(match: re.Match, substitute: SubstitutionCipher) -> str | None:
    """Replace the longest prefix of the match that is a valid IBAN.

    The pattern may also capture short words or numbers that follow the account number.
    """
    value = match["value"]
    while len(compact := value.replace(" ", "")) >= 15:
        country, check_digits, account = compact[:2], compact[2:4], compact[4:]
        if check_digits == iban_check_digits(country, account):
            alphabets = [
                digits if symbol.isdigit() else ascii_uppercase for symbol in account
            ]
            account = "".join(substitute.symbols(f"iban{country}", account, alphabets))
            replaced = country + iban_check_digits(country, account) + account
            return (
                _fill_template(value, str.isalnum, replaced)
                + match["value"][len(value) :]
            )
        value = value.rpartition(" ")[0]
    return None


def _replace_ssn(match: re.Match, substitute: SubstitutionCipher) -> str | None:
    parts = [int(part) for part in match["value"].split("-")]
    if not all(
        part in valid_range for part, valid_range in zip(parts, _SSN_PART_RANGES)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *substitute.symbols("ssn", parts, _SSN_PART_RANGES)
    )


def _replace_ipv4(match: re.Match, substitute: SubstitutionCipher) -> str | None:
    raw_octets = match["value"].split(".")
    octets = [int(octet) for octet in raw_octets]
    if max(octets) > 255:
        return None
    octets = substitute.symbols(
        "ipv4", octets, [_OCTET_RANGES[len(str(octet))] for octet in octets]
    )
    return ".".join(
        str(octet).zfill(len(raw)) for octet, raw in zip(octets, raw_octets)
    )


def _replace_ipv6(match: re.Match, substitute: SubstitutionCipher) -> str | None:
    """Replace a valid IPv6 address with at least three groups.

    Two groups around `::` are more likely a source code identifier than an address.
    """
    value = match["value"]
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    if sum(map(bool, value.split(":"))) < 3:
        return None
    replaced = _substitute_alphanumerics(
        value, "ipv6", substitute, lambda _: _HEX_DIGITS
    )
    return replaced.upper() if value.isupper() else replaced.lower()


def _replace_date(match: re.Match, substitute: SubstitutionCipher) -> str | None:
    month = match["month"]
    is_month_name = not month.isdigit()
    month_number = (
        [name[:3] for name in _MONTH_NAMES].index(month[:3]) + 1
        if is_month_name
        else int(month)
    )
    try:
        ordinal = date(int(match["year"]), month_number, int(match["day"])).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    new_date = date.fromordinal(
        *substitute.symbols("date", [ordinal], [_DATE_ORDINALS])
    )
    fields = {
        "year": f"{new_date.year}",
        "month": f"{new_date.month:02}",
        "day": f"{new_date.day:02}",
    }
    if is_month_name:
        name = _MONTH_NAMES[new_date.month - 1]
        fields |= {
            "month": name if month in _MONTH_NAMES else name[:3],
            "day": f"{new_date.day}",
        }
    text = match["value"]
    offset = match.start("value")
    for field in sorted(fields, key=match.start, reverse=True):
        start, stop = match.span(field)
        text = text[: start - offset] + fields[field] + text[stop - offset :]
    return text


class PiiFormat(NamedTuple):
    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, SubstitutionCipher], str | None]


def _compile_standalone_pattern(value_pattern: str, prefix: str = "") -> re.Pattern:
    """Compile a regex for `value_pattern` after `prefix`, except within a longer word or decimal."""
    lookbehind = r"(?<![A-Za-z\d])(?<!\d\.)"
    lookahead = r"(?![A-Za-z\d]|\.\d)"
    return re.compile(
        f"{lookbehind}{prefix}(?P<value>{value_pattern}){lookahead}", re.ASCII
    )


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = (
    f"(?P<month>{'|'.join(_MONTH_NAMES + [name[:3] for name in _MONTH_NAMES])})"
)
# Slash-separated dates are parsed month-first whenever that gives a valid date.
_DATE_PATTERNS = (
    rf"{_YEAR}-{_MONTH}-{_DAY}(?:T\d\d)?",
    rf"{_YEAR}/{_MONTH}/{_DAY}",
    rf"{_MONTH}/{_DAY}/{_YEAR}",
    rf"{_DAY}[./-]{_MONTH}[./-]{_YEAR}",
    rf"{_MONTH_NAME_PATTERN}\.? {_DAY},? {_YEAR}",
    rf"{_DAY} {_MONTH_NAME_PATTERN}\.?,? {_YEAR}",
)
# Everything except the top-level domain is replaced.
_EMAIL_PATTERN = re.compile(
    r"(?<![\w.%+-])(?P<value>[\w.%+-]++@(?:[\w-]++\.)+)[^\W\d_]{2,}"
)
# To avoid matching prose, a value after a colon must be quoted or contain a digit.
_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"(?i:password|passwd|secret|token|(?:api|access|secret|private)[_-]?key)[\"']?[ \t]*+"
    r"(?:=[ \t]*+[\"']?|:[ \t]*+(?:[\"']|(?=[^\s\d]{0,64}\d)))(?P<value>[^\s\"',;&]{6,})"
)
# Access key prefixes that providers publish for secret scanning.
_KEY_PREFIX_PATTERN = (
    r"(?:A[KS]IA(?=[A-Z\d]{16}(?![A-Z\d]))|gh[opsu]_|xox[abp]-|[sr]k_live_|sk-)"
)

# When matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _replace_email),
    PiiFormat(
        "secret",
        _compile_standalone_pattern(r"[\w-]{16,}+", _KEY_PREFIX_PATTERN),
        _replace_secret,
    ),
    PiiFormat(
        "secret",
        _compile_standalone_pattern(r"[\da-f]{32,}+|[\dA-F]{32,}+"),
        _replace_hex_key,
    ),
    PiiFormat("secret", _SECRET_ASSIGNMENT_PATTERN, _replace_secret),
    PiiFormat(
        "iban",
        _compile_standalone_pattern(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _replace_iban,
    ),
    PiiFormat(
        "ip", _compile_standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _replace_ipv4
    ),
    PiiFormat(
        "ip",
        _compile_standalone_pattern(r"[\dA-Fa-f]{1,4}(?:::?[\dA-Fa-f]{1,4}){2,7}"),
        _replace_ipv6,
    ),
    *(
        PiiFormat("date", _compile_standalone_pattern(pattern), _replace_date)
        for pattern in _DATE_PATTERNS
    ),
    PiiFormat("ssn", _compile_standalone_pattern(r"\d{3}-\d\d-\d{4}"), _replace_ssn),
    PiiFormat(
        "phone",
        _compile_standalone_pattern(r"\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}", r"\+1[ .-]?"),
        _replace_phone,
    ),
    PiiFormat(
        "phone",
        _compile_standalone_pattern(
            r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
        ),
        _replace_phone,
    ),
    PiiFormat(
        "phone",
        _compile_standalone_pattern(
            r"(?:(?:[ .-]| ?\(|\) ?)?\d){7,13}", r"\+(?:7|[2-689]\d)"
        ),
        _replace_phone,
    ),
    PiiFormat(
        "card",
        _compile_standalone_pattern(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _replace_card_number,
    ),
)

# Every line containing a supported PII value matches this pattern, so other lines can be skipped.
PII_PREFILTER_PATTERN = r"[0-9@=:_-]|A[KS]IA"
