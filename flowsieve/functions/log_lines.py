"""Column expressions for parsing the Combined Log Format.

A single regex validates each line, including its calendar date. Request fields have fixed token
positions, so each is extracted independently and Spark can prune the unused ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_blank
from flowsieve.functions.times import SECOND, period_start

REQUEST_FIELDS = ("ip", "timestamp", "method", "url", "status", "size", "user_agent")
REQUEST_SCHEMA = (
    "ip string, timestamp timestamp_ntz, method string, url string, status int, size bigint, "
    "user_agent string"
)
FIRST_ERROR_STATUS = 400
DENIED_STATUSES = (401, 403)
NOT_FOUND_STATUS = 404

# Match only valid Gregorian dates and times, with a UTC offset of at most 18 hours.
_DAY_AND_MONTH = (
    r"(?:0?[1-9]|1\d|2[0-8])/(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
    r"|(?:29|30)/(?:jan|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
    r"|31/(?:jan|mar|may|jul|aug|oct|dec)"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"29/feb/(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_DATE = rf"(?i:(?:{_DAY_AND_MONTH})/(?!0000)\d\d\d\d|{_LEAP_DAY})"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]|\d):(?:[0-5]\d|\d):(?:[0-5]\d|\d)"
_OFFSET = r"(?:[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)|Z)"

# host ident user [time] "method url protocol" status size "referrer" "agent"
_LINE_TEMPLATE = r'(?d)\A\S+ \S+ \S+ \[{time}\] "\S+ \S+ \S+" \d\d\d \S+ ".*?" ".*"'
_LINE_WITH_ANY_TIME = _LINE_TEMPLATE.format(time=".+?")
_LINE_WITH_VALID_TIME = _LINE_TEMPLATE.format(time=f"{_DATE}:{_TIME_OF_DAY} {_OFFSET}")

# Line terminators in uploaded logs. CRLF is handled separately.
_LINE_END = r"[\n-\r\x1c-\x1e\x85\u2028\u2029]"


def is_request(line: Column) -> Column:
    """Check whether the line starts with a well-formed request with a valid time. Never null."""
    return line.isNotNull() & line.rlike(_LINE_WITH_VALID_TIME)


def rejection_reason(line: Column) -> Column:
    """Return the rejection reason for a line that fails `is_request`."""
    return (
        F.when(is_blank(line), "blank")
        .when(line.rlike(_LINE_WITH_ANY_TIME), "bad_time")
        .otherwise("bad_format")
    )


def status_text(line: Column) -> Column:
    """Extract the three-digit status code as a string. Much cheaper than validating the line."""
    return _nth_token(line, 9)


def request_time(line: Column) -> Column:
    """Parse the request timestamp and convert it to UTC."""
    offset = F.replace(_nth_token(line, 5), F.lit(":"))
    timestamp = F.try_to_timestamp(
        F.concat_ws(" ", _nth_token(line, 4), offset),
        F.lit("'['d/MMM/yyyy:H:m:s XX']'"),
    )
    return period_start(F.unix_seconds(timestamp), SECOND)


def request_fields(line: Column) -> dict[str, Column]:
    """Extract the seven typed request fields. Invalid lines give undefined values, not errors."""
    size = _nth_token(line, 10)
    return {
        "ip": F.substring_index(line, " ", 1),
        "timestamp": request_time(line),
        "method": F.substr(_nth_token(line, 6), F.lit(2)),
        "url": _nth_token(line, 7),
        "status": status_text(line).try_cast("int"),
        "size": F.coalesce(
            F.when(size.rlike(r"\A\d+\z"), size.try_cast("bigint")), F.lit(0)
        ),
        "user_agent": _user_agent(line),
    }


def error_flag(status: Column) -> Column:
    """Return 1 for an HTTP error status, otherwise 0."""
    return (status >= FIRST_ERROR_STATUS).cast("int")


def detect_encoding(content: Column) -> Column:
    """Return 'utf-8' for valid UTF-8, falling back to 'latin-1', which accepts any bytes."""
    return F.when(F.is_valid_utf8(content.cast("string")), "utf-8").otherwise("latin-1")


def decode(content: Column, encoding: Column) -> Column:
    """Decode binary content using the encoding returned by `detect_encoding`."""
    return F.when(encoding == "utf-8", content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def split_lines(text: Column) -> Column:
    """Split text into lines. A trailing line terminator does not produce an empty line."""

    def drop_trailing_empty(lines: Column) -> Column:
        return F.slice(
            lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
        )

    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), _LINE_END)
    return F.transform(F.array(lines), drop_trailing_empty)[0]


def _nth_token(line: Column, position: int) -> Column:
    return F.substring_index(F.substring_index(line, " ", position), " ", -1)


def _user_agent(line: Column) -> Column:
    from_referrer = _substring_after(line, F.substring_index(line, " ", 10), ' "')
    from_agent = _substring_after(
        from_referrer, F.substring_index(from_referrer, '" "', 1), '" "'
    )
    return F.substring_index(from_agent, '"', 1)


def _substring_after(text: Column, prefix: Column, separator: str) -> Column:
    """Strip a known prefix and separator, slicing by byte offset to avoid counting characters."""
    position = F.octet_length(prefix) + (len(separator) + 1)
    return F.substr(text.cast("binary"), position).cast("string")
