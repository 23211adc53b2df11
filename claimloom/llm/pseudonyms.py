"""Format-preserving pseudonymization of PII, using only built-in DataFrame functions.

Each value is matched by regex, validated, ranked among all valid values of its format, and replaced with the value at
the rank given by a keyed permutation. This needs no lookup table and no shuffle, yet a value maps to the same
pseudonym in every document and pseudonyms for numbers and dates never collide.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.expressions import interleave, let
from claimloom.llm.feistel import FeistelCipher, integer_divide

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.claimloom.pseudonyms.secret"
TRIAL_KEY = "public key for trial runs"
MIN_DATE = date(1900, 1, 1)
# The factors of 73,049, the number of days in the years 1900 to 2099.
_DAY_FACTORS = (17, 4297)


class PiiFormat(NamedTuple):
    """A PII format. ``replace`` maps a match of ``pattern`` to its pseudonym, or to null if it fails validation."""

    kind: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add a ``replaced`` column listing the replaced PII types in text order.

    - ``card``: 13 to 19 digits with a valid Luhn check digit. The pseudonym also passes the Luhn check.
    - ``account``: the same format with an invalid check digit, e.g. a mistyped card. The Luhn remainder is preserved.
    - ``ssn``: a structurally valid social security number.
    - ``phone``: the ten digits of a North American number, or the last eight of an international one.
    - ``ip``: an IPv4 address. Leading zeros are not preserved.
    - ``date``: a date in the years 1900 to 2099, formatted as 2001-12-31, 12/31/2001 or 31.12.2001.
    - ``email``: irreversibly replaced with keyed hashes of the address and of its domain, under ``.invalid``.

    Separators are preserved, and the same value gets the same digits however it is formatted. Text that matches the
    date, IP address or SSN pattern but fails validation is left unchanged.

    Each row is processed independently and in full, regardless of its length, id or duplicates. Null and empty texts
    are unchanged. Other columns are preserved, except that an existing ``replaced`` is overwritten.
    """
    return _replace_pii(docs, (_EMAIL_FORMAT, *_NUMBER_FORMATS), FeistelCipher(key))


def reveal(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymize` for numbers and dates. Email addresses cannot be restored."""
    return _replace_pii(docs, _NUMBER_FORMATS, FeistelCipher(key, inverse=True))


def get_session_key(spark: SparkSession) -> str:
    """Return the key set in ``SECRET_CONFIG_KEY``. If unset, warn and fall back to the public ``TRIAL_KEY``."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        log.warning(
            "%s is not set: anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    return key or TRIAL_KEY


def _replace_pii(
    docs: DataFrame, formats: Sequence[PiiFormat], cipher: FeistelCipher
) -> DataFrame:
    pii_pattern = F.lit("|".join(dict.fromkeys(fmt.pattern for fmt in formats)))
    text = F.col("row.text").cast("string")

    def build_result(value: Column, kind: str | None) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct(value.alias("value"), F.lit(kind).cast("string").alias("kind")),
        )

    def try_replace(value: Column, fmt: PiiFormat) -> Column:
        replacement = let(
            fmt.replace(value, cipher), partial(build_result, kind=fmt.kind)
        )
        return F.when(value.rlike(f"^(?:{fmt.pattern})$"), replacement)

    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, pii_pattern, 0)
    ).otherwise(F.array())
    replacements = F.transform(
        matches,
        lambda value: F.coalesce(
            *[try_replace(value, fmt) for fmt in formats], build_result(value, None)
        ),
    )
    annotated_docs = docs.select(F.struct("*").alias("row")).withColumn(
        "found", replacements
    )
    new_text = F.when(
        F.size("found") > 0,
        interleave(F.split(text, pii_pattern), F.col("found.value")),
    ).otherwise(text)
    fields = {name: F.col("row")[name] for name in docs.columns}
    fields |= {"text": new_text, "replaced": F.array_compact("found.kind")}
    return annotated_docs.select(*[value.alias(name) for name, value in fields.items()])


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, "[0-9]"), F.split(digits, ""))


def _zero_pad(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _permute_digits(digits: Column, domain: str, cipher: FeistelCipher) -> Column:
    """Encrypt a string of up to 18 digits into a digit string of the same length."""
    width = F.length(digits)
    moduli = [F.pow(F.lit(10), round_fn(width / 2)) for round_fn in (F.floor, F.ceil)]
    return _zero_pad(cipher.permute(domain, digits, *moduli), width)


def _luhn_remainder(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _pseudonymize_account(value: Column, cipher: FeistelCipher) -> Column:
    digits = _extract_digits(value)

    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(
            _luhn_remainder(digits) - _luhn_remainder(F.concat(payload, F.lit("0"))),
            F.lit(10),
        )
        return F.concat(payload, check_digit.cast("string"))

    payload = _permute_digits(F.left(digits, F.length(digits) - 1), "account", cipher)
    return _replace_digits(value, let(payload, append_check_digit))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    return F.when(
        _luhn_remainder(_extract_digits(value)) == 0,
        _pseudonymize_account(value, cipher),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher, n_digits: int) -> Column:
    digits = _extract_digits(value)
    subscriber = _permute_digits(F.right(digits, F.lit(n_digits)), "phone", cipher)
    return _replace_digits(
        value, F.concat(F.left(digits, F.length(digits) - n_digits), subscriber)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Map a valid SSN to a valid pseudonym: area 1-899 excluding 666, group 1-99 and serial 1-9999."""
    area, group, serial = (
        F.split(value, "-")[part].cast("bigint") for part in range(3)
    )
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def format_ssn(rank: Column) -> Column:
        area_ordinal = integer_divide(rank, 99 * 9999) + 1
        new_area = area_ordinal + (area_ordinal >= 666).cast("int")
        return F.format_string(
            "%03d-%02d-%04d",
            new_area,
            integer_divide(rank, 9999) % 99 + 1,
            rank % 9999 + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.permute("ssn", rank, 898 * 99, 9999), format_ssn)
    )


def _pseudonymize_ip(value: Column, cipher: FeistelCipher) -> Column:
    octets = F.split(value, r"\.").cast("array<bigint>")
    rank = F.aggregate(
        octets, F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )

    def format_ip(rank: Column) -> Column:
        return F.format_string(
            "%d.%d.%d.%d", *[F.shiftright(rank, bits) % 256 for bits in (24, 16, 8, 0)]
        )

    return F.when(
        F.array_max(octets) < 256,
        let(cipher.permute("ip", rank, 2**16, 2**16), format_ip),
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher, layout: str) -> Column:
    parts = [
        F.substring(value, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    rank = F.datediff(F.concat_ws("-", *parts).try_cast("date"), F.lit(MIN_DATE))
    new_date = F.date_add(
        F.lit(MIN_DATE), cipher.permute("date", rank, *_DAY_FACTORS).cast("int")
    )
    in_range = rank.between(0, _DAY_FACTORS[0] * _DAY_FACTORS[1] - 1)
    return F.when(in_range, F.date_format(new_date.cast("timestamp_ntz"), layout))


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    address = F.lower(value)
    user = cipher.digest("email", address)
    domain = cipher.digest("domain", F.substring_index(address, "@", -1))
    return F.format_string("u%.20s@d%.12s.invalid", user, domain)


def _with_boundaries(pattern: str) -> str:
    """Add lookarounds that prevent matches inside a longer alphanumeric token or a decimal number.

    A match may still be followed by the ``T`` separator of an ISO 8601 timestamp.
    """
    return rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{pattern})(?:(?=T[0-9]{{2}}:)|(?![0-9A-Za-z]|\.[0-9]))"


_MAILBOX = r"[\p{L}\p{M}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]++"
_EMAIL_FORMAT = PiiFormat(
    "email",
    rf"(?<!{_MAILBOX}){_MAILBOX}++@{_LABEL}(?:\.{_LABEL}){{1,20}}",
    _pseudonymize_email,
)
_LONG_NUMBER_PATTERN = _with_boundaries(
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
)
_NANP_PHONE_PATTERN = (
    r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1[0-9]{10}"
)
_NUMBER_FORMATS = (
    PiiFormat("card", _LONG_NUMBER_PATTERN, _pseudonymize_card),
    PiiFormat("account", _LONG_NUMBER_PATTERN, _pseudonymize_account),
    PiiFormat(
        "ssn", _with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymize_ssn
    ),
    PiiFormat(
        "phone",
        _with_boundaries(_NANP_PHONE_PATTERN),
        partial(_pseudonymize_phone, n_digits=10),
    ),
    PiiFormat(
        "phone",
        _with_boundaries(r"\+[0-9](?:[ -]?[0-9]){8,14}"),
        partial(_pseudonymize_phone, n_digits=8),
    ),
    PiiFormat(
        "ip", _with_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), _pseudonymize_ip
    ),
    PiiFormat(
        "date",
        _with_boundaries(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        partial(_pseudonymize_date, layout="yyyy-MM-dd"),
    ),
    PiiFormat(
        "date",
        _with_boundaries(r"[0-9]{2}/[0-9]{2}/[0-9]{4}"),
        partial(_pseudonymize_date, layout="MM/dd/yyyy"),
    ),
    PiiFormat(
        "date",
        _with_boundaries(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"),
        partial(_pseudonymize_date, layout="dd.MM.yyyy"),
    ),
)
PII_TYPES = tuple(dict.fromkeys(fmt.kind for fmt in (_EMAIL_FORMAT, *_NUMBER_FORMATS)))
