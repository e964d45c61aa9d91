"""PII formats: how each is detected, validated, parsed into digits and formatted back into text.

Each format encodes a value as mixed-radix digits such that every digit sequence represents a valid
value. Any output of the permutation can therefore be written back in the same format.
"""

from datetime import date
from string import ascii_lowercase, ascii_uppercase
from string import digits as decimal_digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.llm.feistel import let

# English month names, and the supported date styles as (regex, Spark date format) pairs.
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATE_STYLES = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (r"(?:0\d|1[0-2])/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"(?:1[3-9]|[23]\d)/\d\d/\d{4}", "dd/MM/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (rf"\d\d? (?:{_MONTHS}) \d{{4}}", "d MMMM yyyy"),
    (rf"(?:{_MONTHS}) \d\d?, \d{{4}}", "MMMM d, yyyy"),
)


class Format:
    """Base class for PII formats. Methods only receive text that fully matches `pattern`."""

    kind: str
    pattern: str

    def read(self, value: Column) -> Column:
        """Parse a value into a struct of `digits`, `radices` and `kept` text; null if invalid."""
        raise NotImplementedError

    def write(self, value: Column, digits: Column) -> Column:
        """Render `digits` in the format of the original value."""
        raise NotImplementedError


class Email(Format):
    """Email address. Preserves character classes (lower, upper, digit) and the top-level domain."""

    kind = "email"
    pattern = r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    _ALPHABET = ascii_lowercase + ascii_uppercase + decimal_digits

    def read(self, value):
        indices = F.transform(self._characters(value), self._place)
        digits = F.transform(indices, lambda i: F.greatest(i, F.lit(0)) % 26)
        radices = F.transform(
            indices, lambda i: F.when(i < 0, 1).when(i < 52, 26).otherwise(10)
        )
        return _parsed_value(
            digits, radices, F.lower(F.substring_index(value, ".", -1))
        )

    def write(self, value, digits):
        def replace_char(char: Column, digit: Column) -> Column:
            index = self._place(char)
            replacement = F.substring(
                F.lit(self._ALPHABET), index - index % 26 + digit + 1, 1
            )
            return F.when(index < 0, char).otherwise(replacement)

        prefix = F.array_join(
            F.zip_with(self._characters(value), digits, replace_char), ""
        )
        return F.concat_ws(".", prefix, F.substring_index(value, ".", -1))

    def _characters(self, value: Column) -> Column:
        return _extract_all(F.regexp_replace(value, r"\.[^.]*$", ""), ".")

    def _place(self, char: Column) -> Column:
        return F.instr(F.lit(self._ALPHABET), char) - 1


class Iban(Format):
    """IBAN. Preserves the country code and any letters, and recomputes the two check digits."""

    kind = "iban"
    pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?(?<=\d))"

    def read(self, value):
        country = F.substring(value, 1, 2)
        account = F.substring(value, 5, 64)
        is_valid = F.substring(value, 3, 2) == self._check_digits(country, account)
        return F.when(is_valid, _parsed_decimal(_extract_digits(account), country))

    def write(self, value, digits):
        country = F.substring(value, 1, 2)
        account = _replace_digits(F.substring(value, 5, 64), _join_digits(digits))
        return let(
            account,
            lambda bban: F.concat(country, self._check_digits(country, bban), bban),
        )

    def _check_digits(self, country: Column, account: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            number = F.concat(remainder.cast("string"), F.conv(char, 36, 10))
            return number.cast("int") % 97

        chars = _extract_all(F.concat(account, country, F.lit("00")), r"\w")
        return F.format_string(
            "%02d", 98 - F.aggregate(chars, F.lit(0), update_remainder)
        )


class Card(Format):
    """Payment card. Preserves the first (network) digit and recomputes the Luhn check digit."""

    kind = "card"
    pattern = r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{4,5}|-\d{6}-\d{4,5})"

    def read(self, value):
        def parse(digits: Column) -> Column:
            parsed = _parsed_decimal(F.slice(digits, 2, F.size(digits) - 2), digits[0])
            return F.when(self._luhn_sum(digits) % 10 == 0, parsed)

        return let(_extract_digits(value), parse)

    def write(self, value, digits):
        payload = F.array_prepend(digits, F.substring(value, 1, 1).cast("int"))
        check_digit = F.pmod(-self._luhn_sum(F.array_append(payload, 0)), 10)
        return _replace_digits(
            value, _join_digits(F.array_append(payload, check_digit))
        )

    def _luhn_sum(self, digits: Column) -> Column:
        doubled = F.transform(F.reverse(digits), lambda digit, i: digit * (1 + i % 2))
        return F.aggregate(
            doubled, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
        )


class SocialSecurityNumber(Format):
    """US SSN. Valid ranges are 1-899 (except 666) for area, 1-99 for group, 1-9999 for serial."""

    kind = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"

    def read(self, value):
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        return _parsed_value(digits, F.lit([898, 99, 9999]))

    def write(self, value, digits):
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class NorthAmericanPhone(Format):
    """NANP phone number. The area code and exchange start with 2-9. Preserves a leading 1."""

    kind = "phone"
    pattern = (
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1 ?[2-9]\d\d[2-9]\d{6}"
    )
    _LOWEST = [2, 0, 0, 2, 0, 0, 0, 0, 0, 0]

    def read(self, value):
        number = F.slice(_extract_digits(value), -10, 10)
        digits = F.zip_with(
            number, F.lit(self._LOWEST), lambda digit, minimum: digit - minimum
        )
        return _parsed_value(digits, F.lit([10 - minimum for minimum in self._LOWEST]))

    def write(self, value, digits):
        number = F.zip_with(
            digits, F.lit(self._LOWEST), lambda digit, minimum: digit + minimum
        )
        return _replace_digits(value, _join_digits(number))


class InternationalPhone(Format):
    """A plus sign and 8-15 digits. Preserves the first two digits (country or region prefix)."""

    kind = "phone"
    pattern = r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"

    def read(self, value):
        digits = _extract_digits(value)
        return _parsed_decimal(
            F.slice(digits, 3, 13), _join_digits(F.slice(digits, 1, 2))
        )

    def write(self, value, digits):
        return _replace_digits(value, _join_digits(digits))


class Ipv4Address(Format):
    """IPv4 address. Each octet keeps its number of digits and stays below 256."""

    kind = "ip"
    pattern = r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4)

    def read(self, value):
        octets = _extract_numbers(value)
        radices = F.transform(
            octets, lambda n: F.when(n < 10, 10).when(n < 100, 90).otherwise(156)
        )
        return _parsed_value(
            F.transform(octets, lambda n: n - self._lowest(n)), radices
        )

    def write(self, value, digits):
        octets = F.zip_with(
            _extract_numbers(value), digits, lambda old, new: self._lowest(old) + new
        )
        return F.array_join(octets.cast("array<string>"), ".")

    def _lowest(self, octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


class CalendarDate(Format):
    """A valid date from 1900 to 2099. Ambiguous slash-separated dates are parsed month-first."""

    kind = "date"
    pattern = "|".join(pattern for pattern, _ in _DATE_STYLES)
    _FIRST, _LAST = date(1900, 1, 1), date(2099, 12, 31)
    # The range contains 73,049 days, which factors as 17 * 4297.
    _RADICES = [17, 4297]

    def read(self, value):
        def encode_date(parsed_date: Column) -> Column:
            offset = F.datediff(parsed_date, F.lit(self._FIRST))
            digits = F.array(
                (offset / self._RADICES[1]).cast("int"), offset % self._RADICES[1]
            )
            is_valid = parsed_date.between(self._FIRST, self._LAST)
            return F.when(is_valid, _parsed_value(digits, F.lit(self._RADICES)))

        return let(
            self._in_style(value, lambda style: F.try_to_date(value, style)),
            encode_date,
        )

    def write(self, value, digits):
        new_date = F.date_add(
            F.lit(self._FIRST), digits[0] * self._RADICES[1] + digits[1]
        )
        return self._in_style(value, lambda style: F.date_format(new_date, style))

    def _in_style(self, value: Column, func) -> Column:
        return F.coalesce(
            *(
                F.when(value.rlike(f"^{pattern}$"), func(style))
                for pattern, style in _DATE_STYLES
            )
        )


# In priority order: if several formats match at the same position, the first is used.
FORMATS = (
    Email(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    NorthAmericanPhone(),
    InternationalPhone(),
    Ipv4Address(),
    CalendarDate(),
)


def _parsed_value(
    digits: Column, radices: Column, preserved: Column | str = ""
) -> Column:
    preserved = F.lit(preserved).cast("string")
    return F.struct(
        digits.alias("digits"), radices.alias("radices"), preserved.alias("kept")
    )


def _parsed_decimal(digits: Column, preserved: Column) -> Column:
    return _parsed_value(digits, F.array_repeat(F.lit(10), F.size(digits)), preserved)


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_all(value, r"\d").cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return _extract_all(value, r"\d+").cast("array<int>")


def _join_digits(digits: Column) -> Column:
    return F.array_join(digits.cast("array<string>"), "")


def _replace_digits(value: Column, new_digits: Column) -> Column:
    """Replace a value's trailing digits with the string `new_digits`, preserving non-digits."""
    chunks = F.reverse(_extract_all(value, r"^\D+|\d\D*"))
    replaced = F.zip_with(
        chunks,
        _extract_all(F.reverse(new_digits), r"\d"),
        lambda chunk, digit: F.coalesce(F.overlay(chunk, digit, 1), chunk),
    )
    return F.array_join(F.reverse(replaced), "")
