"""Keyed, format-preserving pseudonymization of PII using only built-in Spark functions.

Each value is matched by regex, validated, parsed as a mixed-radix number, permuted and formatted
with its original punctuation, so card numbers and dates remain valid. The mapping is deterministic
across documents and runs, never assigns the same pseudonym to different values, and requires no
lookup table.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.feistel import let, permute

# Takes digits and their radices, and returns the permuted digits.
Cipher = Callable[[Column, Column], Column]

# Patterns for each card network's prefix and remaining digits.
_CARD_NETWORKS = {
    "Visa": (r"4", r"\d{12}(?:\d{3}){0,2}"),
    "Mastercard, Mir": (r"5[1-5]|2[2-7]", r"\d{14}"),
    "American Express": (r"3[47]", r"\d{13}"),
    "Diners Club": (r"3[068]", r"\d{12}(?:\d\d)?"),
    "JCB, UnionPay, Discover": (r"35|6[245]", r"\d{14,17}"),
    "Maestro, Elo, Verve": (r"5[06-8]|6[37]", r"\d{14,17}"),
    "Discover, RuPay": (r"60\d\d", r"\d{12}"),
    "RuPay": (r"8[12]", r"\d{14}"),
    "Uzcard, Napas, Troy, Humo": (r"8600|9704|9792|9860", r"\d{12}"),
}
_CARD_NETWORK_PATTERN = "|".join(
    f"^(?:{prefix})(?={rest}$)" for prefix, rest in _CARD_NETWORKS.values()
)

# Supported date formats and the regex that matches each one.
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
}

# The 200 years from this date span 17 * 4297 days, so a day offset fits two mixed-radix digits.
_MIN_DATE = date(1900, 1, 1)
_DATE_RADICES = (17, 4297)

_BASE36_ALPHABET = string.digits + string.ascii_lowercase


@dataclass(frozen=True)
class _PiiType:
    """A PII type. `rewrite` returns the pseudonym for a `pattern` match, or null if invalid."""

    pattern: str
    rewrite: Callable[[Column, Cipher], Column]


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(text, pattern).cast("array<bigint>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` in `text` with the n-th element of `replacements`."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements.cast("array<string>"),
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(parts, "")


def _permute_digits(
    digits: Column, cipher: Cipher, prefix_len: Column | int = 0
) -> Column:
    """Permute decimal digits, leaving the first `prefix_len` unchanged."""
    suffix_len = F.size(digits) - prefix_len
    suffix = cipher(
        F.slice(digits, prefix_len + 1, suffix_len),
        F.array_repeat(F.lit(10), suffix_len),
    )
    return F.concat(F.slice(digits, 1, prefix_len), suffix)


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            digit * 2 % 10 + F.floor(digit / 5)
        )

    terms = F.transform(F.reverse(digits), weight_digit)
    return (
        F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, term: acc + term) % 10
    )


def _rewrite_card_number(value: Column, cipher: Cipher) -> Column:
    """Permute a card number, preserving the network prefix and recomputing the Luhn check digit."""
    digits = _extract_numbers(value)
    prefix_len = F.length(
        F.regexp_extract(F.array_join(digits, ""), _CARD_NETWORK_PATTERN, 0)
    )
    is_valid = (prefix_len > 0) & (_luhn_remainder(digits) == 0)
    permuted = _permute_digits(
        F.slice(digits, 1, F.size(digits) - 1), cipher, prefix_len
    )

    def with_check_digit(payload: Column) -> Column:
        return F.array_append(
            payload, (10 - _luhn_remainder(F.array_append(payload, 0))) % 10
        )

    return F.when(
        is_valid, _replace_matches(value, r"\d", let(permuted, with_check_digit))
    )


def _iban_remainder(value: Column) -> Column:
    chars = _extract_matches(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), r"\w"
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _rewrite_iban(value: Column, cipher: Cipher) -> Column:
    """Permute an IBAN, preserving the country code and letters and recomputing the check digits."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def with_check_digits(bban: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), bban))
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), bban)

    is_valid = (with_check_digits(account) == value) & (
        F.size(_extract_numbers(account)) >= 6
    )
    permuted = _replace_matches(
        account, r"\d", _permute_digits(_extract_numbers(account), cipher)
    )
    return F.when(is_valid, let(permuted, with_check_digits))


def _rewrite_phone_number(value: Column, cipher: Cipher) -> Column:
    """Permute a phone number, preserving +1, +7 or the first two digits of other country codes."""
    digits = _extract_numbers(value)
    prefix_len = (
        F.when(value.rlike(r"^\+[17]"), 1).when(value.startswith("+"), 2).otherwise(0)
    )
    permuted = _replace_matches(
        value, r"\d", _permute_digits(digits, cipher, prefix_len)
    )
    return F.when(F.size(digits).between(9, 15), permuted)


def _rewrite_ssn(value: Column, cipher: Cipher) -> Column:
    """Permute an SSN, keeping it valid: no all-zero field and no area of 666 or above 899."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= 666).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(is_valid, let(cipher(digits, F.lit([898, 99, 9999])), format_ssn))


def _rewrite_ip_address(value: Column, cipher: Cipher) -> Column:
    octets = _extract_numbers(value, r"\d+")
    is_valid = (F.array_max(octets) < 256) & (F.array_join(octets, ".") == value)
    return F.when(is_valid, F.array_join(cipher(octets, F.lit([256] * 4)), "."))


def _rewrite_date(value: Column, cipher: Cipher) -> Column:
    """Permute a date, preserving its format. Month-name formats drop the day's leading zero."""
    high, low = _DATE_RADICES

    def apply_matching_format(func: Callable[[str], Column]) -> Column:
        formats = _DATE_FORMATS.items()
        return F.coalesce(
            *(F.when(value.rlike(f"^{regex}$"), func(fmt)) for fmt, regex in formats)
        )

    def format_date(permuted: Column) -> Column:
        new_date = F.date_add(
            F.lit(_MIN_DATE), (permuted[0] * low + permuted[1]).cast("int")
        )
        return apply_matching_format(lambda fmt: F.date_format(new_date, fmt))

    def permute_date(days: Column) -> Column:
        digits = cipher(F.array(F.floor(days / low), days % low), F.lit([high, low]))
        return F.when(days.between(0, high * low - 1), let(digits, format_date))

    parsed_date = apply_matching_format(lambda fmt: F.try_to_date(value, fmt))
    return let(F.datediff(parsed_date, F.lit(_MIN_DATE)), permute_date)


def _rewrite_email(value: Column, cipher: Cipher) -> Column:
    """Permute an email address, preserving character classes, case and the top-level domain."""
    pattern = r"[A-Za-z0-9](?=.*\.)"
    chars = _extract_matches(value, pattern)

    def get_class_offset(char: Column) -> Column:
        return F.when(char <= "9", 0).otherwise(10)

    def format_char(char: Column, digit: Column) -> Column:
        position = (digit + get_class_offset(char) + 1).cast("int")
        new_char = F.substr(F.lit(_BASE36_ALPHABET), position, F.lit(1))
        return F.when(char.between("A", "Z"), F.upper(new_char)).otherwise(new_char)

    digits = F.transform(
        chars, lambda c: F.conv(c, 36, 10).cast("int") - get_class_offset(c)
    )
    radices = F.transform(chars, lambda c: F.when(c <= "9", 10).otherwise(26))
    return _replace_matches(
        value, pattern, F.zip_with(chars, cipher(digits, radices), format_char)
    )


# Order matters: if several patterns match at the same position, the first takes precedence.
PII_TYPES = {
    "email": _PiiType(
        r"(?<![.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    "iban": _PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _rewrite_iban,
    ),
    "card": _PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _rewrite_card_number,
    ),
    "ssn": _PiiType(r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    "phone": _PiiType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ -]?\d){8,14}",
        _rewrite_phone_number,
    ),
    "ip": _PiiType(r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ip_address),
    "date": _PiiType("|".join(_DATE_FORMATS.values()), _rewrite_date),
}

# Reject matches inside a longer word or dotted number, but allow a time component after a date.
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?:(?![A-Za-z0-9])(?!\.\d)|(?=T\d\d:))"


def pseudonymize(
    documents: DataFrame, key: str, kinds: Sequence[str] = (*PII_TYPES,)
) -> DataFrame:
    """Pseudonymize PII in `text`, adding `n_replaced` and `replaced_kinds` (in match order).

    Rows are processed whole and independently, without a shuffle. Other columns pass through, but
    existing `n_replaced` and `replaced_kinds` columns are overwritten. Null text stays null with no
    replacements, and matches that fail validation are unchanged. Empty input yields empty output.

    Anyone with `key` can reverse this with `depseudonymize`. The key appears in the query plan, so
    treat event logs as secrets, or redact the key with spark.sql.redaction.string.regex.
    """
    return _rewrite_texts(documents, key, kinds, backwards=False)


def depseudonymize(
    documents: DataFrame, key: str, kinds: Sequence[str] = (*PII_TYPES,)
) -> DataFrame:
    """Replace pseudonyms in `text` with their original values."""
    return _rewrite_texts(documents, key, kinds, backwards=True)


def _rewrite_texts(
    documents: DataFrame, key: str, kinds: Sequence[str], backwards: bool
) -> DataFrame:
    if not key or not kinds or not set(kinds) <= set(PII_TYPES):
        raise ValueError(f"Give a key and some of the kinds {', '.join(PII_TYPES)}.")
    selected_types = {name: kind for name, kind in PII_TYPES.items() if name in kinds}
    pattern = f"{_BEFORE}(?:{'|'.join(kind.pattern for kind in selected_types.values())}){_AFTER}"
    text = F.col("text")

    def try_rewrite(name: str, value: Column) -> Column:
        def cipher(digits: Column, radices: Column) -> Column:
            return let(
                radices, lambda r: permute(digits, r, F.lit(f"{key}|{name}"), backwards)
            )

        finding = F.struct(
            F.lit(name).alias("kind"),
            PII_TYPES[name].rewrite(value, cipher).alias("new"),
        )
        return F.when(value.rlike(f"^(?:{PII_TYPES[name].pattern})$"), finding)

    def build_finding(value: Column) -> Column:
        finding = F.coalesce(*(try_rewrite(name, value) for name in selected_types))
        return let(finding, lambda x: x.withField("old", value))

    def apply_replacements(findings: Column) -> Column:
        replacements = F.transform(findings, lambda x: F.ifnull(x["new"], x["old"]))
        replaced = F.filter(findings, lambda x: x["new"].isNotNull())["kind"]
        rewritten = F.when(
            F.size(replaced) > 0, _replace_matches(text, pattern, replacements)
        ).otherwise(text)
        return F.struct(
            rewritten.alias("text"),
            F.size(replaced).cast("bigint").alias("n_replaced"),
            replaced.alias("replaced_kinds"),
        )

    # Most texts contain no digit or "@", so prefilter to avoid running the full regex on them.
    candidate_text = F.when(text.rlike("[0-9@]"), text).otherwise("")
    findings = F.transform(_extract_matches(candidate_text, pattern), build_finding)
    passthrough_names = documents.drop("text", "n_replaced", "replaced_kinds").columns
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in passthrough_names
    ]
    return documents.select(
        *passthrough_cols, F.inline(F.transform(F.array(findings), apply_replacements))
    )
