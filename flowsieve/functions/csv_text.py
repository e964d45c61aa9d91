"""RFC 4180 parsing and quoting for CSV files stored in a column, each with its own schema.

`from_csv` cannot read these because it requires a single schema and one record per row.
Unquoted text, the common case, takes a fast path without regex matching.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers prevent backtracking and stack overflows on long records.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?)?+[^,\r\n]*'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,\r\n]*'
_UNCLOSED_RECORD = rf'\A(?:{_CLOSED_FIELD}[,\r\n])*+"{_INSIDE_QUOTES}\z'
_QUOTED_AND_REST = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def drop_byte_order_mark(text: Column) -> Column:
    """Remove the leading UTF-8 byte order mark (BOM), if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    lines = F.array_remove(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), "")
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD), 0)
    ).otherwise(lines)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record ends inside a quoted field."""
    return record.contains('"') & record.rlike(_UNCLOSED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted values. A quote that does not start its field is literal."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields that `split_fields` would produce, but return 0 for an empty record."""
    n_commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    n_fields = F.regexp_count(F.concat(F.lit(","), record), F.lit(f",{_FIELD}"))
    return (
        F.when(record == "", 0)
        .when(record.contains('"'), n_fields)
        .otherwise(n_commas + 1)
    )


def join_fields(values: Column) -> Column:
    """Serialize an array of values as a CSV record; the inverse of `split_fields`."""
    return F.array_join(F.transform(values, _quote), ",", "")


def header_index(name: str, header: Column) -> Column:
    """Return the zero-based index of the first `name` in the header, or null if it is missing."""
    return F.nullif(F.array_position(header, name).cast("int") - 1, F.lit(-1))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_AND_REST, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_AND_REST, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _quote(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)
