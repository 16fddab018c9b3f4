"""Replace PII in text with format-preserving pseudonyms, using only built-in Spark functions.

Each value is matched by a regex, validated, and permuted within the valid values of its format: a card number maps to
another with a valid check digit, and a date maps to a date. The permutation depends only on the secret, so pseudonyms
are consistent across documents and runs, distinct values never collide, and no lookup table or shuffle is needed.

Pseudonyms hide values but not their frequencies, and values from small domains such as dates can be guessed from
context. Keys derived from the secret appear in the query plan, so protect event logs as you would the secret.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    datediff,
    expr,
    floor,
    format_string,
    from_csv,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    to_csv,
    transform,
    when,
    zip_with,
)

from linkframe.llm.feistel import ALPHANUMERIC, FeistelCipher, let, substitute
from linkframe.llm.tasks import with_struct_fields

# The 73,049 days from 1900 through 2099, encoded as two mixed-radix digits.
_MIN_DATE = "DATE '1900-01-01'"
_DAY_RADICES = (17, 4297)

_MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SECRET_NAMES = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_WORD_WITH_DIGIT = r"(?=[A-Za-z_/+-]*+[0-9])[\w/+-]{8,}+"
_DOMAIN = rf"(?:[{ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}"

# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# After eight digits, an international phone number ends where a date or another hyphenated number begins.
_NEXT_VALUE = rf"\d{{3}}-\d{{2,3}}-\d{{4}}|\d{{4}}-\d{{2}}-\d{{2}}|\d{{2,4}}/\d{{2}}/|\d\d? {_MONTHS} \d{{4}}"
_INTERNATIONAL_PHONE = rf"\+\d(?:[ -]?\d){{7}}(?:(?:-| (?!{_NEXT_VALUE}))?\d){{0,7}}"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
)

# A match must not be part of a longer word or number, but a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.[0-9])|(?=T[0-9]{2}:))"


@dataclass(frozen=True)
class PiiFormat:
    """A type of PII. ``pseudonym`` maps a match of the Java regex ``pattern`` to its replacement, or null if invalid.

    Every match must contain a digit or the substring ``mark``. Texts with no digit and no format's mark are skipped.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    mark: str | None = None


def date_format(datetime_format: str, pattern: str) -> PiiFormat:
    """Build a ``PiiFormat`` for valid dates from 1900 to 2099 in a Spark datetime format.

    A given date maps to the same pseudonymous date in every format.
    """
    num_blocks, days_per_block = _DAY_RADICES
    # Only the CSV functions parse and format dates independently of the session time zone, which may skip days.
    csv_options = {"dateFormat": datetime_format, "sep": "\t"}

    def permute_date(day_offset: Column, cipher: FeistelCipher) -> Column:
        permuted = cipher.symbols(
            array(floor(day_offset / days_per_block), day_offset % days_per_block),
            lit([num_blocks, days_per_block]),
        )
        new_date = date_add(
            expr(_MIN_DATE),
            let(permuted, lambda digits: digits[0] * days_per_block + digits[1]),
        )
        return when(
            day_offset.between(0, num_blocks * days_per_block - 1),
            to_csv(struct(new_date), csv_options),
        )

    def pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
        parsed = from_csv(value, "day date", csv_options)["day"]
        return let(
            datediff(parsed, expr(_MIN_DATE)),
            lambda day_offset: permute_date(day_offset, cipher),
        )

    return PiiFormat("date", pattern, pseudonymize_date)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute everything except the top-level domain."""
    tld_pattern = r"\.[^.]*$"
    return concat(
        cipher.characters(regexp_replace(value, tld_pattern, "")),
        regexp_extract(value, tld_pattern, 0),
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Keep the first digit, which identifies the network, permute the middle, and recompute the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        candidates = transform(
            lit(list("0123456789")), lambda digit: concat(payload, digit)
        )
        return F.filter(candidates, _passes_luhn)[0]

    middle = cipher.characters(substring(value, 2, F.length(value) - 2))
    return when(
        _passes_luhn(value),
        let(concat(substring(value, 1, 1), middle), append_check_digit),
    )


def _passes_luhn(number: Column) -> Column:
    return call_function("luhn_check", _extract_digits(number))


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Keep the country code, permute the account number, and recompute the check digits."""
    country = substring(value, 1, 2)
    account = substring(value, 5, 64)

    def with_check_digits(number: Column) -> Column:
        characters = regexp_extract_all(
            concat(number, country, lit("00")), lit("[0-9A-Z]"), 0
        )
        values = transform(
            characters, lambda character: conv(character, 36, 10).cast("int")
        )
        remainder = aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), number)

    return when(
        with_check_digits(account) == value,
        let(cipher.characters(account), with_check_digits),
    )


def _iban_pattern() -> str:
    """Build the IBAN regex.

    For IBANs written in groups of four, only the country code determines where the match ends, so unlisted countries
    must have numeric account numbers.
    """

    def build_grouped_pattern(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        suffix = f" [0-9A-Z]{{{remainder}}}" if remainder else ""
        return rf"(?:{countries.replace(' ', '|')})\d\d(?: [0-9A-Z]{{4}}){{{num_groups}}}{suffix}"

    listed_pattern = "|".join(
        build_grouped_pattern(*entry) for entry in _IBAN_COUNTRIES.items()
    )
    # Four groups of digits after an unknown country code are more likely a card number.
    unlisted_pattern = r"[A-Z]{2}\d\d(?!(?: \d{4}){4}(?! \d)| [A-Z]{2}\d\d) [0-9A-Z]{4}(?: \d{4}){1,6}(?: \d{1,3})?"
    return (
        rf"(?=[A-Z]{{2}}\d\d)(?:[0-9A-Z]{{15,34}}|{listed_pattern}|{unlisted_pattern})"
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize numbers of 8 to 15 digits. Only the last ten are permuted, so a +1 prefix does not affect them."""
    last_ten_pattern = "(?:[0-9][^0-9]*){1,10}$"
    pseudonym = concat(
        regexp_replace(value, last_ten_pattern, ""),
        cipher.characters(regexp_extract(value, last_ten_pattern, 0)),
    )
    return when(F.length(_extract_digits(value)).between(8, 15), pseudonym)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute within valid SSNs: no part is all zeros, and area numbers 666 and 900 to 999 are never issued."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(cipher.symbols(ranks, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, keeping each octet below 256 and preserving its digit count."""
    parts = split(value, r"\.")
    octets = parts.cast("array<int>")
    lower_bounds = transform(parts, lambda part: lit([0, 10, 100])[F.length(part) - 1])
    radices = transform(parts, lambda part: lit([10, 90, 156])[F.length(part) - 1])
    ranks = zip_with(octets, lower_bounds, lambda octet, low: octet - low)
    pseudonym = array_join(
        zip_with(
            cipher.symbols(ranks, radices), lower_bounds, lambda rank, low: rank + low
        ),
        ".",
    )
    return when((array_min(ranks) >= 0) & (array_max(octets) < 256), pseudonym)


def _pseudonymize_credential(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a credential, keeping its identifying prefix, such as ``AKIA`` or ``password=``."""
    prefix_pattern = f"^(?:AKIA|{_SECRET_NAMES})"
    return concat(
        regexp_extract(value, prefix_pattern, 0),
        cipher.characters(regexp_replace(value, prefix_pattern, "")),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


PII_FORMATS = (
    PiiFormat(
        "email",
        rf"[{ALPHANUMERIC}ß._%+-]{{1,64}}+@{_DOMAIN}",
        _pseudonymize_email,
        mark="@",
    ),
    PiiFormat(
        "credential",
        rf"AKIA[0-9A-Z]{{16}}|{_SECRET_NAMES}{_WORD_WITH_DIGIT}",
        _pseudonymize_credential,
        mark="AKIA",
    ),
    PiiFormat("iban", _iban_pattern(), _pseudonymize_iban),
    PiiFormat(
        "card",
        r"\d{16}|[2-6]\d{12,18}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiFormat(
        "phone", f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}", _pseudonymize_phone
    ),
    date_format("yyyy-MM-dd", r"\d{4}-\d{2}-\d{2}"),
    date_format("yyyy/MM/dd", r"\d{4}/\d{2}/\d{2}"),
    date_format("dd.MM.yyyy", r"\d{2}\.\d{2}\.\d{4}"),
    date_format("MM/dd/yyyy", r"\d{2}/\d{2}/\d{4}"),
    date_format("d MMMM yyyy", rf"[1-9]\d? {_MONTHS} \d{{4}}"),
    date_format("MMMM d, yyyy", rf"{_MONTHS} [1-9]\d?, \d{{4}}"),
)


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace every valid PII value in ``text``, and add a ``replaced`` column listing their kinds in order.

    All other content is unchanged, and null text stays null. Where formats overlap, the leftmost match takes
    precedence, then the format listed first, even if the match is invalid: given five groups of four digits, only the
    first four are tried as a card number. Rows are processed independently, and only ``text`` is read.
    """
    return with_struct_fields(
        docs, _replace_pii(col("text"), secret, formats, inverse=False)
    )


def depseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and formats."""
    return with_struct_fields(
        docs, _replace_pii(col("text"), secret, formats, inverse=True)
    )


def _replace_pii(
    text: Column, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    combined_pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"

    def build_replacement(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            is_match = value.rlike(f"^(?:{fmt.pattern})$")
            pseudonym = when(
                is_match, fmt.pseudonym(value, FeistelCipher(secret, fmt.kind, inverse))
            )
            return let(
                pseudonym,
                lambda new_value: when(
                    new_value.isNotNull(), array(new_value, lit(fmt.kind))
                ),
            )

        return coalesce(*map(try_format, formats), array(value, lit(None)))

    def apply_replacements(replacements: Column) -> Column:
        kinds = array_compact(transform(replacements, lambda pair: pair[1]))
        new_text = substitute(
            text, combined_pattern, transform(replacements, lambda pair: pair[0])
        )
        return struct(
            when(size(kinds) > 0, new_text).otherwise(text).alias("text"),
            kinds.alias("replaced"),
        )

    may_contain_pii = reduce(
        or_,
        (text.contains(fmt.mark) for fmt in formats if fmt.mark),
        text.rlike("[0-9]"),
    )
    matches = when(
        may_contain_pii, regexp_extract_all(text, lit(combined_pattern), 0)
    ).otherwise(array())
    return let(transform(matches, build_replacement), apply_replacements)
