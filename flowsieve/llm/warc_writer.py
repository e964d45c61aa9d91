"""Write pages as WARC 1.1 archives (ISO 28500), deduplicating identical payloads.

Records are built with Spark SQL functions and written by Spark's text writer, one archive per
task. This supports any file system Spark can access, and failed attempts leave no partial output.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.names import column
from flowsieve.operators.lookup import Lookup

# The WARC profile URI for identical-payload revisits, and the alphabet used to encode digests.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# WARC extension field that stores the page ID.
PAGE_ID_FIELD = "Page-ID"

BLANK_LINE = "\r\n\r\n"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: str | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one WARC record per row to a new directory. Payloads may be UTF-8 text or binary.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID becomes the response record and the others become revisit records that refer to it.
    `compression="gzip"` produces smaller archives, but they are not splittable on read.

    Null payloads are written as empty, null URLs are omitted, and line breaks in URLs are
    percent-encoded. Null IDs sort lowest. Rows tied for the largest ID are all written as
    responses with the same record ID. Payloads are never segmented across records. Empty input
    produces no records. Other columns are ignored.
    """
    payload = F.coalesce(column(payload_column).cast("binary"), F.lit(b""))
    df = pages.select(
        column(id_column).alias("id"),
        column(url_column).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, since the records' SHA-1 digest is open to collision attacks.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("id").alias("response_id"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
    )
    df = Lookup.build(duplicates, ["content"], "n_pages").attach(
        df, spread_by=["id"], how="left"
    )
    records = df.select(_format_record(captured_at or datetime.now(UTC)))
    records.write.text(output_dir, compression=compression, lineSep=BLANK_LINE)


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, converting 10 hex digits to 8 at a time."""
    parts = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(parts, lambda part: F.lpad(F.conv(part, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET)


def _format_record(captured_at: datetime) -> Column:
    """Format a record without its trailing blank line. Spark strings can hold arbitrary bytes."""
    is_revisit = F.isnotnull("response_id") & ~F.col("response_id").eqNullSafe(
        F.col("id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("id"),
            "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": _escape_newlines("url"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), payload_digest(F.col("payload"))
            ),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("response_id")),
            PAGE_ID_FIELD: _escape_newlines("id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    return F.concat(warc_header, http_header, body)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block with its trailing blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(fields[name]).cast("string"))
        for name in fields
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE))


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    digest = F.md5(F.concat_ws(":", F.hex("content"), F.col(id_column).cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_newlines(column_name: str) -> Column:
    text = F.replace(F.col(column_name).cast("string"), F.lit("\r"), F.lit("%0D"))
    return F.replace(text, F.lit("\n"), F.lit("%0A"))
