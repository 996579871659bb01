"""Format-preserving pseudonymization of PII, using only built-in Spark SQL functions.

Each value is encoded as a mixed-radix number, permuted under a secret key and rendered in its
original layout. The mapping is deterministic and one-to-one across all documents, and needs no
lookup table or shuffle. Anyone with the key can reverse it.

Values derived from the key appear in the query plan, so treat plans and event logs as secrets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickengine.llm.batches import sanitize_utf8, with_struct_fields
from tickengine.llm.feistel import let, permute

# Don't match inside a longer word or number, but allow a time component after a date.
_BEFORE = r"(?<!\w)(?<!\d\.)"
_AFTER = r"(?:(?=T\d\d:)|(?!\w|\.\d))"
# Digits, plus lowercase and uppercase ASCII and Latin-1 letters.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = (
    "0123456789",
    ascii_lowercase,
    ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
)
# The years 1900 through 2099 span exactly 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<int>")


def _replace_digits(text: Column, digits: Column) -> Column:
    """Replace the digits in ``text`` with ``digits``, in order."""
    parts = F.zip_with(
        F.split(text, r"\d"), digits, lambda sep, digit: F.concat_ws("", sep, digit)
    )
    return F.array_join(parts, "")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class Format:
    """A text format for one ``kind`` of PII. By default, all decimal digits are permuted."""

    kind: str
    pattern: str

    def is_valid(self, text: Column) -> Column:
        return F.lit(True)

    def digits(self, text: Column) -> Column:
        """Extract the digits to permute from a valid value."""
        return _extract_numbers(text)

    def radices(self, text: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.digits(text)))

    def fixed_part(self, text: Column) -> Column:
        """Return the preserved part. Values that differ in it are permuted independently."""
        return F.lit("")

    def written(self, text: Column, digits: Column) -> Column:
        """Render ``digits`` as a valid value in the layout of ``text``."""
        return _replace_digits(text, digits)


class CardNumber(Format):
    """A Luhn-valid card number. The first digit (the industry identifier) is preserved."""

    def is_valid(self, text: Column) -> Column:
        return self._luhn_remainder(_extract_numbers(text)) == 0

    def digits(self, text: Column) -> Column:
        return _extract_numbers(_extract_digits(text), r"(?<=\d)\d(?=\d)")

    def fixed_part(self, text: Column) -> Column:
        return F.substring(text, 1, 1)

    def written(self, text: Column, digits: Column) -> Column:
        payload = F.concat(_extract_numbers(self.fixed_part(text)), digits)
        check_digit = (10 - self._luhn_remainder(F.array_append(payload, 0))) % 10
        return _replace_digits(text, F.array_append(payload, check_digit))

    def _luhn_remainder(self, digits: Column) -> Column:
        doubled = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
        weighted = F.transform(
            F.reverse(digits), lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d)
        )
        return _array_sum(weighted) % 10


class BankAccount(Format):
    """An IBAN with a valid mod-97 checksum. The country code and other letters are preserved."""

    def is_valid(self, text: Column) -> Column:
        checksum_matches = self._check_digits(text) == F.substring(text, 3, 2)
        return checksum_matches & (F.size(self.digits(text)) > 1)

    def digits(self, text: Column) -> Column:
        return _extract_numbers(F.substr(text, F.lit(5)))

    def fixed_part(self, text: Column) -> Column:
        return F.regexp_replace(text, "[^A-Z]", "")

    def written(self, text: Column, digits: Column) -> Column:
        return let(
            _replace_digits(text, F.concat(F.lit([0, 0]), digits)),
            lambda account: F.overlay(account, self._check_digits(account), 3),
        )

    def _check_digits(self, text: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            return F.concat(remainder, F.conv(character, 36, 10)).cast("int") % 97

        rearranged = F.concat(
            F.substr(text, F.lit(5)), F.substring(text, 1, 2), F.lit("00")
        )
        remainder = F.aggregate(
            _split_characters(F.translate(rearranged, " ", "")),
            F.lit(0),
            update_remainder,
        )
        return F.format_string("%02d", 98 - remainder)


class SocialSecurityNumber(Format):
    """An SSN with an area from 001 to 899 (excluding 666) and a nonzero group and serial."""

    def is_valid(self, text: Column) -> Column:
        return text.rlike(r"^(?!000|666|9)...-(?!00)..-(?!0000)")

    def digits(self, text: Column) -> Column:
        area, group, serial = (_extract_numbers(text, r"\d+")[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, text: Column) -> Column:
        return F.lit([898, 99, 9999])

    def written(self, text: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class PhoneNumber(Format):
    """An 8- to 15-digit number. The last ten are permuted, excluding any delimited country code."""

    def is_valid(self, text: Column) -> Column:
        return F.length(_extract_digits(text)).between(8, 15)

    def digits(self, text: Column) -> Column:
        national_number = _extract_digits(
            F.regexp_replace(text, r"^\+(\d{1,3}(?=\D)|\d)", "")
        )
        return _extract_numbers(F.right(national_number, F.lit(10)))

    def written(self, text: Column, digits: Column) -> Column:
        prefix = F.slice(
            _extract_numbers(text), 1, F.length(_extract_digits(text)) - F.size(digits)
        )
        return _replace_digits(text, F.concat(prefix, digits))


class IpAddress(Format):
    """An IPv4 address: four octets from 0 to 255."""

    def is_valid(self, text: Column) -> Column:
        return F.array_max(self.digits(text)) < 256

    def digits(self, text: Column) -> Column:
        return _extract_numbers(text, r"\d+")

    def radices(self, text: Column) -> Column:
        return F.lit([256] * 4)

    def written(self, text: Column, digits: Column) -> Column:
        return F.array_join(digits, ".")


@dataclass(frozen=True)
class CalendarDate(Format):
    """A valid date from 1900 to 2099. It maps to the same pseudonym in every ``layout``."""

    layout: str

    def is_valid(self, text: Column) -> Column:
        return self._day_number(text).between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1)

    def digits(self, text: Column) -> Column:
        day_offset = self._day_number(text)
        radix = _DAY_RADICES[0]
        return F.array(day_offset % radix, F.floor(day_offset / radix).cast("int"))

    def radices(self, text: Column) -> Column:
        return F.lit(list(_DAY_RADICES))

    def written(self, text: Column, digits: Column) -> Column:
        date = F.date_add(
            F.to_date(F.lit(_FIRST_DAY)), digits[0] + _DAY_RADICES[0] * digits[1]
        )
        return F.date_format(date, self.layout)

    def _day_number(self, text: Column) -> Column:
        return F.datediff(
            F.try_to_date(text, self.layout), F.to_date(F.lit(_FIRST_DAY))
        )


class EmailAddress(Format):
    """Permutes each local-part character within its ``_ALPHABETS`` entry; others are preserved."""

    def digits(self, text: Column) -> Column:
        return F.transform(
            self._name(text), lambda char: F.position(char, self._alphabet(char)) - 1
        )

    def radices(self, text: Column) -> Column:
        return F.transform(
            self._name(text), lambda char: F.length(self._alphabet(char))
        )

    def fixed_part(self, text: Column) -> Column:
        return F.lower(F.substring_index(text, "@", -1))

    def written(self, text: Column, digits: Column) -> Column:
        def replace_character(character: Column, digit: Column) -> Column:
            return F.substr(self._alphabet(character), digit + 1, F.lit(1))

        local_part = F.array_join(
            F.zip_with(self._name(text), digits, replace_character), ""
        )
        return F.concat_ws("@", local_part, F.substring_index(text, "@", -1))

    def _name(self, text: Column) -> Column:
        return _split_characters(F.substring_index(text, "@", 1))

    def _alphabet(self, character: Column) -> Column:
        cases = [
            (F.lit(alphabet).contains(character), F.lit(alphabet))
            for alphabet in _ALPHABETS
        ]
        return _build_case_when(cases).otherwise(character)


# Order matters: if several formats match at the same position, the first takes precedence.
FORMATS = (
    EmailAddress(
        "email", r"[\w\p{L}][\w\p{L}.%+-]{0,63}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"
    ),
    BankAccount(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
    ),
    CardNumber(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    ),
    IpAddress("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}"),
    SocialSecurityNumber("ssn", r"\d{3}-\d\d-\d{4}"),
    PhoneNumber("phone", r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
    PhoneNumber("phone", r"\+\d{8,15}|\+\d{1,3}(?: \(\d{1,4}\))?(?:[ -]\d{1,10}){1,5}"),
    CalendarDate("date", r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    CalendarDate("date", r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    CalendarDate("date", r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    CalendarDate("date", rf"[1-9]\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    CalendarDate("date", rf"{_MONTH} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
)


def pseudonymize(
    documents: DataFrame,
    key: bytes,
    column: str = "text",
    formats: Sequence[Format] = FORMATS,
) -> DataFrame:
    """Pseudonymize PII in ``column``, adding the replacement count ``n_replaced`` and ``kinds``.

    The default formats cover card numbers, IBANs, SSNs, phone numbers, IPv4 addresses, dates and
    the local part of email addresses. Matches that fail validation are left unchanged, as is all
    other text. Each pseudonym passes the same validation as the original value.

    Null and empty texts pass through with no replacements. Each row is processed whole and
    independently, so duplicate rows give identical results and empty input gives empty output.
    If several formats match, the first listed takes precedence. Input columns with the same names
    as the added columns are overwritten.
    """
    replaced = _replace_pii(sanitize_utf8(column), key, formats, inverse=False)
    return with_struct_fields(
        documents, let(replaced, lambda result: _build_result_struct(result, column))
    )


def pseudonymize_text(
    text: Column, key: bytes, formats: Sequence[Format] = FORMATS
) -> Column:
    """Return only the pseudonymized text. See ``pseudonymize``."""
    return _replace_pii(text, key, formats, inverse=False)["text"]


def depseudonymize_text(
    text: Column, key: bytes, formats: Sequence[Format] = FORMATS
) -> Column:
    """Reverse ``pseudonymize_text``. Lossless except for leading zeros in IPv4 addresses."""
    return _replace_pii(text, key, formats, inverse=True)["text"]


def _build_result_struct(result: Column, column: str) -> Column:
    count = F.size(result["kinds"]).cast("bigint")
    return F.struct(
        result["text"].alias(column),
        count.alias("n_replaced"),
        result["kinds"].alias("kinds"),
    )


def _replace_pii(
    text: Column, key: bytes, formats: Sequence[Format], inverse: bool
) -> Column:
    """Return a struct of the rewritten ``text`` and the ``kinds`` of the replaced values."""
    if not key:
        raise ValueError("pseudonyms need a secret key")
    pii_pattern = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}"

    def apply_replacements(values: Column) -> Column:
        parts = F.zip_with(
            F.split(text, pii_pattern),
            values,
            lambda sep, value: F.concat_ws("", sep, value["text"]),
        )
        return _text_and_kinds_struct(
            F.array_join(parts, ""), F.array_compact(values["kind"])
        )

    candidates = F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    replacements = F.transform(
        candidates, lambda value: _pseudonymize_value(value, key, formats, inverse)
    )
    unchanged = _text_and_kinds_struct(text, F.array().cast("array<string>"))
    return F.when(
        text.rlike("[0-9@]"), let(replacements, apply_replacements)
    ).otherwise(unchanged)


def _text_and_kinds_struct(text: Column, kinds: Column) -> Column:
    return F.struct(text.alias("text"), kinds.alias("kinds"))


def _pseudonymize_value(
    value: Column, key: bytes, formats: Sequence[Format], inverse: bool
) -> Column:
    """Return a struct of a candidate's replacement ``text`` and its ``kind`` (null if invalid)."""

    def parse_value(index: int, fmt: Format) -> Column:
        fields = F.struct(
            F.lit(index).alias("form"),
            F.lit(fmt.kind).alias("kind"),
            fmt.digits(value).alias("digits"),
            fmt.radices(value).alias("radices"),
            fmt.fixed_part(value).alias("fixed"),
        )
        return F.when(fmt.is_valid(value), fields)

    def build_replacement(parsed: Column) -> Column:
        def render(digits: Column) -> Column:
            rendered = enumerate(fmt.written(value, digits) for fmt in formats)
            return _build_case_when(
                [(parsed["form"] == index, text) for index, text in rendered]
            )

        tweak = F.concat_ws(
            ":", parsed["kind"], parsed["fixed"], F.size(parsed["digits"])
        )
        digits = permute(parsed["digits"], parsed["radices"], tweak, key, inverse)
        text = F.when(parsed.isNotNull(), let(digits, render)).otherwise(value)
        return F.struct(text.alias("text"), parsed["kind"].alias("kind"))

    cases = [
        (value.rlike(f"^(?:{fmt.pattern})$"), parse_value(index, fmt))
        for index, fmt in enumerate(formats)
    ]
    return let(_build_case_when(cases), build_replacement)


def _build_case_when(cases: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))
