"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value that passes its format's validation is replaced with another valid value of the same format,
chosen by a keyed permutation. Equal values map to the same pseudonym in every document, regardless of
spacing or formatting, and distinct values never collide. There is no lookup table, so no shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8, when
from pyspark.sql.pandas.types import from_arrow_type

from tapemart.llm.feistel import FeistelCipher

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH = "|".join(_MONTHS)
_SHORT_MONTH = "|".join(_SHORT_MONTHS)
_FIRST_DAY = date(1900, 1, 1).toordinal()
_END_DAY = date(2100, 1, 1).toordinal()

# Date formats as (regex, field order, output template). The first one that yields a valid date is used.
_DATE_FORMATS = (
    (r"(\d{4})-(\d\d)-(\d\d)", "ymd", "{y}-{m:02}-{d:02}"),
    (r"(\d{4})/(\d\d)/(\d\d)", "ymd", "{y}/{m:02}/{d:02}"),
    (r"(\d\d?)\.(\d\d?)\.(\d{4})", "dmy", "{d:02}.{m:02}.{y}"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "mdy", "{m:02}/{d:02}/{y}"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "dmy", "{d:02}/{m:02}/{y}"),
    (r"(\d\d?)-(\d\d?)-(\d{4})", "mdy", "{m:02}-{d:02}-{y}"),
    (r"(\d\d?)-(\d\d?)-(\d{4})", "dmy", "{d:02}-{m:02}-{y}"),
    (rf"(\d\d?) ({_MONTH}) (\d{{4}})", "dmy", "{d} {month} {y}"),
    (rf"({_MONTH}) (\d\d?), (\d{{4}})", "mdy", "{month} {d}, {y}"),
    (rf"({_MONTH}) (\d\d?) (\d{{4}})", "mdy", "{month} {d} {y}"),
    (rf"(\d\d?) ({_SHORT_MONTH}) (\d{{4}})", "dmy", "{d} {month:.3} {y}"),
    (rf"(\d\d?)-({_SHORT_MONTH})-(\d{{4}})", "dmy", "{d:02}-{month:.3}-{y}"),
    (rf"({_SHORT_MONTH}) (\d\d?), (\d{{4}})", "mdy", "{month:.3} {d}, {y}"),
)

# Country codes grouped by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_LENGTHS = {
    country: length
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}

# Value ranges for one-, two- and three-digit IPv4 octets.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))

# Minimum secret lengths with and without a digit, since ordinary prose can also follow keywords such as "token:".
_MIN_SECRET, _MIN_SECRET_WITHOUT_DIGIT = 6, 64

# Prefixes after which any value is treated as a credential, regardless of its length or content.
_PASSWORD_ASSIGNMENT_PATTERN = re.compile(r"(?i)password(?:=|.*[\"'])")

# Permutation time is quadratic in the length, so credentials are split into chunks of at most this size.
_SECRET_CHUNK_SIZE = 8192


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _replace_digits(value: str, replacements: Iterable[str]) -> str:
    replacement_iter = iter(replacements)
    return re.sub(r"[0-9]", lambda _: next(replacement_iter), value)


def _permute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return f"{cipher.permute(int(number), 10 ** len(number), tweak):0{len(number)}}"


def _permute_characters(
    value: str, alphabets: tuple[str, ...], cipher: FeistelCipher, tweak: str
) -> str:
    char_alphabets = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in value
    ]
    return "".join(cipher.permute_symbols(value, char_alphabets, tweak))


def _luhn_check_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted_digits) % 10)


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    number = _extract_digits(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(number[1:-1], cipher, f"card {number[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(value: str) -> str:
    rearranged = value[4:].replace(" ", "") + value[:2] + "00"
    return f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02}"


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and bank code letters and recomputing the check digits."""
    account_digits = _extract_digits(value[4:])
    if not account_digits or _iban_check_digits(value) != value[2:4]:
        return None
    permuted = value[:4] + _replace_digits(
        value[4:], _permute_digits(account_digits, cipher, f"iban {value[:2]}")
    )
    return permuted[:2] + _iban_check_digits(permuted) + permuted[4:]


def _is_valid_ssn(number: int) -> bool:
    area = number // 10**6
    group = number // 10**4 % 100
    serial = number % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    number = int(_extract_digits(value))
    if not _is_valid_ssn(number):
        return None
    return _replace_digits(
        value, f"{cipher.permute(number, 10**9, 'ssn', _is_valid_ssn):09}"
    )


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a phone number, preserving any country code: +1, +7, or otherwise the first two digits."""
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_length = (1 if number[0] in "17" else 2) if value.startswith("+") else 0
    return _replace_digits(
        value,
        number[:prefix_length]
        + _permute_digits(number[prefix_length:], cipher, "phone"),
    )


def _pseudonymise_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = [int(part) for part in value.split(".")]
    alphabets = [_OCTET_RANGES[len(part) - 1] for part in value.split(".")]
    if any(octet not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ipv4")))


def _parse_date(value: str) -> tuple[int, str] | None:
    """Return the days since 1900-01-01 and the format template, or None if not a valid date from 1900 to 2099."""
    for pattern, field_order, template in _DATE_FORMATS:
        if match := re.fullmatch(pattern, value):
            year, month, day = (match[field_order.index(field) + 1] for field in "ymd")
            month_number = (
                int(month) if month.isdigit() else _SHORT_MONTHS.index(month[:3]) + 1
            )
            try:
                ordinal = date(int(year), month_number, int(day)).toordinal()
            except ValueError:
                continue
            if _FIRST_DAY <= ordinal < _END_DAY:
                return ordinal - _FIRST_DAY, template
    return None


def _date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date, preserving its format. Day-first dates with slashes or dashes stay unambiguous."""
    if (parsed := _parse_date(value)) is None:
        return None
    days, template = parsed

    def format_date(number: int) -> str:
        day = date.fromordinal(_FIRST_DAY + number)
        return template.format(
            y=day.year, m=day.month, d=day.day, month=_MONTHS[day.month - 1]
        )

    def round_trips(number: int) -> bool:
        return "month" in template or _parse_date(format_date(number)) == (
            number,
            template,
        )

    return format_date(cipher.permute(days, _END_DAY - _FIRST_DAY, "date", round_trips))


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise an email's local part, preserving the domain and each character's class (digit, lower, upper)."""
    local_part, _, domain = value.rpartition("@")
    lowercased = local_part.encode().lower().decode()
    permuted = _permute_characters(
        lowercased, (digits, ascii_lowercase), cipher, f"email {domain.lower()}"
    )
    return (
        "".join(
            new.upper() if old in ascii_uppercase else new
            for old, new in zip(local_part, permuted)
        )
        + f"@{domain}"
    )


def _pseudonymise_secret(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise a credential, keeping hex values hex. Long values are split evenly to avoid short chunks."""
    alphabets = (digits, "abcdef", "ABCDEF", ascii_lowercase[6:], ascii_uppercase[6:])
    num_chunks = -(-len(value) // _SECRET_CHUNK_SIZE)
    chunks = (
        value[i * len(value) // num_chunks : (i + 1) * len(value) // num_chunks]
        for i in range(num_chunks)
    )
    tweaks = ["secret", *(f"secret {i}" for i in range(1, num_chunks))]
    return "".join(
        _permute_characters(chunk, alphabets, cipher, tweak)
        for chunk, tweak in zip(chunks, tweaks)
    )


_PSEUDONYMISERS = {
    "email": _pseudonymise_email,
    "secret": _pseudonymise_secret,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "ipv4": _pseudonymise_ipv4,
    "date": _date,
    "phone": _pseudonymise_phone,
}

_SECRET_PREFIX_PATTERN = r"(?:(?i:token|secret|password|api[_-]?key|access[_-]?key)[\"']? ?[:=] ?[\"']?|Bearer )"

_PII_CANDIDATE_PATTERN = re.compile(
    r"(?u:(?<![\w.%+-])(?P<email>[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}))"
    rf"|{_SECRET_PREFIX_PATTERN}(?P<secret>[\w/+.!@#$%^*?~|:=-]*[\w/+-])"
    r"|(?<![A-Za-z0-9])(?<!\d\.)(?:"
    r"(?P<iban>[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?))"
    r"|(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})"
    r"|(?P<ipv4>\d{1,3}(?:\.\d{1,3}){3})"
    rf"|(?P<date>{'|'.join(pattern for pattern, _, _ in _DATE_FORMATS)})"
    r"|(?P<phone>(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}|(?:\.\d{1,4}){3,6}))"
    r")(?:(?=T\d\d:)|(?![A-Za-z0-9]|\.\d))",
    re.ASCII,
)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "value": pa.string()}
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _is_credential(match: re.Match) -> bool:
    """Check that a candidate secret is neither prose nor the prefix of other PII, such as a spaced card number."""
    value = match["secret"]
    start = match.start("secret")
    other_match = _PII_CANDIDATE_PATTERN.match(match.string, start)
    if (
        other_match
        and other_match.lastgroup != "secret"
        and other_match.end() > match.end()
    ):
        if any(
            _PSEUDONYMISERS[other_match.lastgroup](candidate, FeistelCipher(b""))
            for candidate in _candidate_values(other_match)
        ):
            return False
    if _PASSWORD_ASSIGNMENT_PATTERN.fullmatch(match.string, match.start(), start):
        return True
    return len(value) >= (
        _MIN_SECRET if _extract_digits(value) else _MIN_SECRET_WITHOUT_DIGIT
    )


def _candidate_values(match: re.Match) -> Iterator[str]:
    """Yield the values to try for a match. Groups past a country's IBAN length may be a trailing amount or word."""
    value = match[match.lastgroup]
    if match.lastgroup == "secret" and not _is_credential(match):
        return
    if match.lastgroup == "iban" and (length := _IBAN_LENGTHS.get(value[:2])):
        yield " ".join(value.split()[: -(-length // 4)])
    yield value


def _pseudonymise_text(text: str, cipher: FeistelCipher) -> dict | None:
    """Return the pseudonymised text and its replacement spans, or None if it contains no valid PII."""
    parts = []
    spans = []
    search_pos = 0
    input_pos = 0
    output_pos = 0
    while match := _PII_CANDIDATE_PATTERN.search(text, search_pos):
        # Advance by one character, since an invalid match may overlap a valid one (e.g. a year before a card number).
        kind = match.lastgroup
        search_pos = match.start() + 1
        for candidate in _candidate_values(match):
            if (pseudonym := _PSEUDONYMISERS[kind](candidate, cipher)) is not None:
                output_start = output_pos + match.start(kind) - input_pos
                input_end = match.start(kind) + len(candidate)
                parts += [text[input_pos : match.start(kind)], pseudonym]
                search_pos = input_end
                input_pos = input_end
                output_pos = output_start + len(pseudonym)
                spans.append(
                    {
                        "kind": kind,
                        "start": output_start,
                        "end": output_pos,
                        "value": pseudonym,
                    }
                )
                break
    return (
        {"text": "".join([*parts, text[input_pos:]]), "spans": spans} if spans else None
    )


def pseudonymise(docs: DataFrame, key: bytes, reveal: bool = False) -> DataFrame:
    """Pseudonymise card numbers, IBANs, SSNs, phone numbers, IPv4 addresses, dates, emails and credentials.

    Returns the input rows with ``text`` rewritten and a ``spans`` column holding the ``kind``, ``start``,
    ``end`` and new ``value`` of each replacement. Offsets are code points in the new text. Numbers that fail
    their checksum and invalid dates are left unchanged. With the same key, ``reveal`` restores the original
    values, except for optional leading zeros in dates, abbreviated months whose pseudonym is May (restored
    as the full month name), and number sequences that can be parsed in two ways.

    A credential follows a keyword such as "token" and has no maximum length. It ends at a space, a quote, a
    bracket, a backslash, one of ``,;&`` or a non-ASCII character. Quoted passwords and values after
    ``password=`` always count as credentials. Other values need at least 6 characters if they contain a
    digit, or 64 if they do not.

    Null and empty text is returned unchanged, with no spans. Rows are processed independently, so duplicates
    are preserved and empty input produces an empty result. Other columns pass through, except that an
    existing ``spans`` column is overwritten.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    cipher = FeistelCipher(key, inverse=reveal)
    result_type = from_arrow_type(_RESULT_TYPE)

    @arrow_udf(result_type)
    def pseudonymise_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [
                    _pseudonymise_text(text.as_py(), cipher) if text.is_valid else None
                    for text in texts
                ],
                _RESULT_TYPE,
            )

    # Every format contains a digit, an "@" or a credential keyword, so prefilter to keep all other text in the JVM.
    text = col("text").cast("string")
    result = pseudonymise_udf(
        when(text.rlike(f"[0-9@]|{_SECRET_PREFIX_PATTERN}"), make_valid_utf8(text))
    )
    empty_spans = array().cast(result_type["spans"].dataType)
    return docs.withColumns(
        {
            "text": coalesce(result["text"], text),
            "spans": coalesce(result["spans"], empty_spans),
        }
    )
