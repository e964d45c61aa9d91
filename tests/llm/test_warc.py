"""The pages, forged records and corrupt archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import random
import re

import pytest

from flowsieve.errors import InputError
from flowsieve.llm.warc_reader import read_warc, resolve_revisits
from flowsieve.llm.warc_writer import write_warc
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpus

SCHEMA = "page_id bigint, url string, html binary"


def record(block, claimed=None):
    length = len(block) if claimed is None else claimed
    header = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: %d" % length
    return b"\r\n\r\n".join([header, block, b""])


def edge_case_payloads():
    rng = random.Random(0)
    fragments = [
        b"\r\n",
        b"\n",
        b"WARC/1.",
        b"\nWARC/1.1\r\n",
        b"\xff\x00\xc3",
        b"x" * 90,
    ]
    fragments += [
        record(b"forged"),
        *(record(b"", length) for length in (5, 160, 10**14)),
    ]
    random_payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(150)
    ]
    return [*random_payloads, record(record(b"nested") * 60), b"y" * 300_000]


def reference_records(data):
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert rest[length : length + 4] == b"\r\n\r\n"
        yield fields, rest[:length].partition(b"\r\n\r\n")[2]
        data = rest[length + 4 :]


def read_payloads(spark, path, **options):
    return collect_rows(read_warc(spark, str(path), **options).select("payload"))


@pytest.mark.parametrize("split_bytes", [10**8, 997])
def test_reads_only_top_level_records(spark, configure, tmp_path, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.files.maxPartitionNum": 16})
    blocks = edge_case_payloads()
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(record(b)) for b in blocks)
    )
    (tmp_path / "empty.warc").touch()
    assert_same_rows(read_payloads(spark, tmp_path), list(zip(blocks * 2)))


def test_round_trip(spark, like_a_cluster, tmp_path):
    rows = [
        (i, f"http://a.example/{i}", html)
        for i, html in enumerate(edge_case_payloads())
    ]
    rows += [
        (200, None, None),
        (None, "http://example.org/é\r\nWARC/1.0\r\n", b"x" * 90),
    ]
    rows += [(201, "http://example.org/twice", "é".encode())] * 2
    write_warc(
        corpus.with_clashing_columns(corpus.create_documents(spark, rows, SCHEMA)),
        f"{tmp_path}/w",
    )

    records = resolve_revisits(read_warc(spark, f"{tmp_path}/w"), "payload")
    expected = []
    for page_id, url, html in rows:
        matching_ids = [
            row[0]
            for row in rows
            if (row[2] or b"") == (html or b"") and row[0] is not None
        ]
        record_type = (
            "response" if page_id == max(matching_ids, default=None) else "revisit"
        )
        page_id = None if page_id is None else str(page_id)
        expected.append(
            (page_id, url and url.replace("\r\n", "%0D%0A"), record_type, html or b"")
        )
    assert_same_rows(
        collect_rows(records["page_id", "url", "record_type", "payload"]), expected
    )


def test_reference_parser_reads_written_archives(spark, tmp_path):
    rows = [(1, "a", b"long"), (2, "b", b"long"), (3, "c", b"few"), (4, "d", b"few")]
    pages = corpus.create_documents(spark, rows, SCHEMA)
    write_warc(pages, f"{tmp_path}/w", min_revisit_bytes=4, compression="gzip")
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("w/part-*")
    )
    headers, bodies = zip(
        *sorted(reference_records(data), key=lambda rec: rec[0]["Page-ID"])
    )
    assert bodies == (b"", b"long", b"few", b"few")
    assert [header["WARC-Type"] for header in headers] == ["revisit"] + ["response"] * 3
    assert headers[0]["WARC-Refers-To"] == headers[1]["WARC-Record-ID"]
    digest = base64.b32encode(hashlib.sha1(b"long").digest()).decode()
    assert headers[0]["WARC-Payload-Digest"] == f"sha1:{digest}"


@pytest.mark.parametrize(
    "damage", [record(record(b"cut"))[:-9], record(b"long", 2) + record(b"x")]
)
def test_corrupt_archive_raises_if_strict_else_returns_valid_prefix(
    spark, tmp_path, damage
):
    (tmp_path / "bad.warc").write_bytes(record(b"good") + damage)
    with pytest.raises(InputError, match="bad.warc"):
        read_payloads(spark, tmp_path)
    assert_same_rows(read_payloads(spark, tmp_path, strict=False), [(b"good",)])


def test_empty_table(spark, tmp_path):
    write_warc(corpus.create_documents(spark, [], SCHEMA), f"{tmp_path}/w")
    assert read_payloads(spark, tmp_path / "w") == []
