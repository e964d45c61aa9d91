"""Test data generators. All addresses, requests, flows and corrupt files are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowsieve.operators.flows import FEATURES, HEADERS, MEASURES
from flowsieve.sources.tables import table_path

# In the test time zone, a one-hour DST gap begins a few minutes after this timestamp.
START = datetime(2024, 3, 10, 1, 55)

_TEXT = pa.string()
_ID = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
_MEASURES = dict.fromkeys(MEASURES, _TEXT)
_NODE = pa.struct(
    dict(node_no=_INT, feature_no=_INT, threshold=_REAL, node_value=_REAL)
)
COLUMNS = {
    "access_log": dict(
        line_id=_ID,
        site=_TEXT,
        file_name=_TEXT,
        line_no=_ID,
        received_at=_TIME,
        line_text=_TEXT,
    ),
    "flow_captures": dict(
        flow_id=_ID,
        file_name=_TEXT,
        started_at=_TIME,
        source_ip=_TEXT,
        destination_ip=_TEXT,
        destination_port=_INT,
        **_MEASURES,
        sensor_note=_TEXT,
    ),
    "labelled_flows": dict(flow_id=_ID, file_name=_TEXT, **_MEASURES, label_name=_TEXT),
    "flow_feed": dict(
        record_id=_ID, file_name=_TEXT, written_at=_TIME, **_MEASURES, label_name=_TEXT
    ),
    "uploads": dict(
        upload_id=_ID, file_name=_TEXT, uploaded_at=_TIME, file_bytes=pa.binary()
    ),
    "saved_models": dict(model_id=_ID, saved_at=_TIME, label_names=pa.list_(_TEXT)),
    "model_trees": dict(
        tree_id=_ID,
        model_id=_ID,
        tree_no=_INT,
        tree_weight=_REAL,
        nodes=pa.list_(_NODE),
    ),
}

ADDRESSES = [
    "10.0.0.9",
    "10.0.0.10",
    "2001:db8::1",
    "Host.example",
    "host.example",
    "\uff48",
    "😀",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        " nan\t",
        "-NaN",
        "n/a",
        "12,5",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "٣",
    ),
    *(
        ".",
        "e5",
        "1e",
        "1 2",
        "7\u00a0",
        "7\x85",
        "\x1f7",
        "infinit",
        "+-1",
        "1\r2",
        '"',
        "\\N",
    ),
    *(" 7 ", "\v7\f", "7\n", "7\r\n", "+1e3", "-.5", "5.", "-0", "007", "1E-2"),
    *("inf", "-Infinity", " +INF ", "1e999"),
]
EDGE_CASE_NOTES = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '",',
        "back\\",
        '\\"',
        "\\N",
    ),
    *(
        "two\nlines",
        "cr\ronly",
        "both\r\nends",
        "\n",
        "\r",
        "#hash",
        "nul\0byte",
        "süd → 記録",
    ),
    *("null", "\ufeffmark", '"\n"', "long" * 5000),
]
EDGE_CASE_TIMES = [
    *(
        "9/Mar/2024:3:5:6 -0700",
        "10/MAR/2024:08:00:00 +05:45",
        "10/mar/2024:02:30:00 Z",
    ),
    *(
        "29/Feb/2024:23:59:59 -1800",
        "29/Feb/2000:00:00:00 -0000",
        "31/Dec/1969:23:59:59 +0000",
    ),
    *(
        "05/Oct/1582:00:00:00 +18:00",
        "29/Feb/2023:00:00:00 +0000",
        "29/Feb/1900:00:00:00 +0000",
    ),
    *(
        "31/Apr/2024:00:00:00 +0000",
        "00/Mar/2024:00:00:00 +0000",
        "10/Mar/2024:24:00:00 +0000",
    ),
    *(
        "10/Mar/2024:10:60:00 +0000",
        "10/Mar/2024:10:00:60 +0000",
        "10/Mar/2024:10:00:00 +1801",
    ),
    *(
        "10/Mar/2024:10:00:00 +0060",
        "10/Mar/2024:10:00:00 +01",
        "10/Mar/2024:10:00:00 z",
    ),
    *(
        "10/Mar/2024:10:00:00",
        "10/Mrz/2024:10:00:00 +0000",
        "10/March/2024:10:00:00 +0000",
    ),
    *(
        "10/Mar/24:10:00:00 +0000",
        "10/Mar/2024:10:00:00 +0000] [x",
        " 9/Mar/2024:10:00:00 +0000",
    ),
]


def write_tables(data_dir, n_parts=3, **tables):
    """Write each table as Parquet part files. Omitted tables are empty, except the model tables."""
    tables = {**make_models(), **tables}
    for table_name in COLUMNS:
        rows = tables.get(table_name, [])
        for part in range(n_parts if rows else 1):
            add_part_file(data_dir, table_name, rows[part::n_parts])
    return str(data_dir)


def add_part_file(data_dir, table_name, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(COLUMNS[table_name])), part_path
    )


def log_line(
    ip="10.0.0.9", time=START, status=200, url="/", size="12", tail='"-" "Probe/1.0"'
):
    timestamp = time if isinstance(time, str) else f"{time:%d/%b/%Y:%H:%M:%S} +0000"
    return f'{ip} - - [{timestamp}] "GET {url} HTTP/1.1" {status} {size} {tail}'


def log_rows(lines):
    return [
        dict(
            line_id=i,
            file_name="a.log",
            line_no=i + 1,
            received_at=START,
            line_text=line,
        )
        for i, line in enumerate(lines)
    ]


def flow(no, attack=False, **changes):
    """Build a valid row for any flow table. The current model flags it if `attack` is true."""
    values = ("40", "1", "10", "6", "0") if attack else ("3", "9", "5000", "300", "900")
    return {
        **dict(
            flow_id=no,
            record_id=no,
            file_name="a.csv",
            started_at=START,
            written_at=START,
        ),
        **dict(source_ip="10.0.0.9", destination_ip="192.0.2.1", flow_duration="100"),
        **dict(zip(FEATURES, values), label_name="DDoS" if attack else "BENIGN"),
        **changes,
    }


def csv_bytes(flows, columns=tuple(HEADERS), pad="", line_end="\n"):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(pad + HEADERS.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in flows)
    return buffer.getvalue().encode()


def make_upload_rows(files):
    return [
        dict(upload_id=i, file_name=name, uploaded_at=START, file_bytes=content)
        for i, (name, content) in enumerate(files)
    ]


def make_models():
    """Build three small models covering both label orders, a `saved_at` tie and zero margins."""

    def make_tree(model_id, tree_no, weight, nodes):
        structs = [
            dict(
                zip(
                    ("node_no", "node_value", "feature_no", "threshold"),
                    (node_no, *node),
                )
            )
            for node_no, node in nodes.items()
        ]
        tree_id = 100 * model_id - tree_no
        return dict(
            zip(
                COLUMNS["model_trees"],
                (tree_id, model_id, tree_no, weight, structs[::-1]),
            )
        )

    next_day = START + timedelta(days=1)
    packet_split_nodes = {
        1: (0.1, 0, 7.0),
        2: (0.8,),
        3: (-0.3, 2, 900.0),
        6: (-0.9,),
        7: (0.25,),
    }
    return {
        "saved_models": [
            dict(model_id=9, saved_at=START, label_names=["PortScan", "DDoS"]),
            dict(model_id=5, saved_at=next_day, label_names=["DDoS", "BENIGN"]),
            dict(model_id=4, saved_at=next_day, label_names=["BENIGN", "DDoS"]),
        ],
        "model_trees": [
            make_tree(9, 0, 1.0, {1: (0.0, 1, 2.0), 2: (0.5,), 3: (0.0,)}),
            make_tree(
                5,
                2,
                0.1,
                {1: (0.2, 3, 6.0), 2: (0.0,), 3: (1.5, 1, 4.0), 6: (3.0,), 7: (-1.0,)},
            ),
            make_tree(5, 0, 1.0, packet_split_nodes),
            make_tree(5, 1, 0.5, {1: (-0.1, 4, 0.0), 2: (-0.5,), 3: (0.3,)}),
            make_tree(4, 0, 1.0, {1: (0.0, 2, 100.0), 2: (0.7,), 3: (-0.6,)}),
            make_tree(4, 1, 0.1, {1: (0.4,)}),
            # Orphaned tree from an interrupted save.
            make_tree(7, 0, 1.0, packet_split_nodes),
        ],
    }


def make_edge_case_tables():
    rng = random.Random(1)
    feed = _make_edge_case_flows(rng, 300)
    return {
        "access_log": _make_edge_case_access_log(rng),
        "flow_captures": _make_edge_case_flows(rng, 500),
        "labelled_flows": _make_edge_case_flows(rng, 400),
        "flow_feed": feed + rng.choices(feed, k=40) + [feed[0]] * 150,
        "uploads": make_upload_rows(_make_edge_case_files(rng)),
    }


def _random_timestamp(rng):
    """Return a random timestamp, favouring gaps of exactly 1 or 5 minutes, or one second more."""
    seconds = 300 * rng.randrange(24) + rng.choice([0, 0, 0, 1, 59, 60, 61, 299])
    return START + timedelta(days=rng.choice([0, 0, 0, -1]), seconds=seconds)


def _make_valid_log_lines(rng, count):
    return [
        log_line(
            rng.choice(ADDRESSES + ADDRESSES[:1] * 3 + [f"10.1.0.{rng.randrange(30)}"]),
            _random_timestamp(rng),
            rng.choice([200, 200, 200, 399, 400, 401, 403, 404, 500]),
            rng.choice(
                ["/", "/a", "/A", "/a?x=1", "?only", "/é", f"/p{rng.randrange(40)}"]
            ),
        )
        for _ in range(count)
    ]


def _make_edge_case_log_lines():
    tails = [
        *(
            '"" ""',
            '"-" "a \\"b\\" c"',
            '"a "b" c" "agent" 7 "more"',
            '"-" " é\u2028\r "',
            '"-"',
        ),
        *(
            '"-" "open',
            '" " "',
            '"" " "',
            '"-"  "gap"',
            '"-" "cut\n"',
            '"-" "x"\n"y"',
            "",
        ),
    ]
    sizes = ["-", "-5", "+5", "1.5", "007", "٣", *[str(2**63 - 1)] * 2, str(2**63)]
    return [
        *(None, "", " \t\v", "\u00a0", "no request", " " + log_line(), log_line()[:40]),
        *(log_line(time=time) for time in EDGE_CASE_TIMES),
        *(log_line(tail=tail) for tail in tails),
        *(log_line(size=size) for size in sizes),
        *(log_line(status=status) for status in ("40", "4011", "099", "999", "٤٠٤")),
        *(
            log_line(url=url)
            for url in ("/a b", "/tab\t", "/v\v", '/"q"', "/\u00a0", "/" * 9000)
        ),
    ]


def _make_edge_case_access_log(rng):
    def make_burst(ip, seconds):
        return [log_line(ip, START + timedelta(seconds=s), 401) for s in seconds]

    lines = _make_valid_log_lines(rng, 600) + _make_edge_case_log_lines()
    lines += make_burst("10.2.0.1", [0] * 5 + [59] * 5) + make_burst(
        "10.2.0.2", [0] * 5 + [60] * 5
    )
    rows = log_rows(lines)
    for row in rows:
        row["site"] = rng.choice(["shop", "shop", "Shop", "", None])
        row["file_name"] = rng.choice(["a.log", "A.log", "b/é.log"])
        row["line_no"] = rng.choice([1, rng.randrange(1, 200), rng.randrange(1, 200)])
        row["received_at"] = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 0, 1])
        )
    return [
        *rows,
        {**rows[0], "line_id": -1, "file_name": "junk.log", "line_text": "junk"},
    ]


def _make_edge_case_flows(rng, count):
    rows = [flow(i, True, sensor_note=note) for i, note in enumerate(EDGE_CASE_NOTES)]
    for name in MEASURES:
        rows += [
            flow(len(rows) + i, True, **{name: v})
            for i, v in enumerate(EDGE_CASE_NUMBERS)
        ]
    for flow_id in range(len(rows), len(rows) + count):
        is_attack = rng.random() < 0.5
        file_index = rng.randrange(7)
        started_at = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 0, 1, -1])
        )
        row = flow(
            flow_id,
            is_attack,
            file_name=["Z.csv", "a.csv", "b.csv", "é.csv", "c d.csv", "", "e.csv"][
                file_index
            ],
            started_at=rng.choice([started_at] * 9 + [None]),
            written_at=START
            + timedelta(minutes=[-1, 0, 5, 20, 1439, 1440, 1500][file_index]),
            source_ip=rng.choice(
                [*ADDRESSES, None, *[f"10.3.0.{rng.randrange(150)}"] * 8]
            ),
            destination_ip=rng.choice(
                ["192.0.2.1", "192.0.2.1", "192.0.2.2", "", None]
            ),
            fwd_packets=str(rng.randrange(7, 60) if is_attack else rng.randrange(1, 9)),
            bwd_packets=str(rng.randrange(-1, file_index + 1)),
            flow_iat_mean=str(
                rng.randrange(41) * 25 if is_attack else rng.expovariate(1e-4)
            ),
            fwd_pkt_len_mean=rng.choice(["6", "6.0", "-0.0", "0", "44.5", "300"]),
        )
        if rng.random() < 0.15:
            row["label_name"] = rng.choice(
                [None, "", " ", "ddos", " DDoS", "PortScan", "BENIGN"]
            )
        rows.append(row)
    overrides = [
        dict(flow_iat_mean="0"),
        dict(flow_iat_mean="-35"),
        dict(fwd_packets="inf"),
    ]
    return rows + [
        flow(-i, True, file_name=f"{i}.csv", **v) for i, v in enumerate(overrides, 1)
    ]


def _make_edge_case_files(rng):
    def make_log(count, line_end="\n"):
        return line_end.join(_make_valid_log_lines(rng, count))

    edge_case_flows = _make_edge_case_flows(rng, 300)
    valid_flows = edge_case_flows[-303:-3]
    wide_columns = (
        "sensor_note",
        "label_name",
        *FEATURES,
        "ip",
        "fwd_packets",
        "total fwd packets",
    )
    flows_with_notes = [
        {**row, "sensor_note": note, "ip": note}
        for row, note in zip(valid_flows, EDGE_CASE_NOTES)
    ]
    flows_with_both_ips = [
        {**row, "ip": "unused", "Source IP": row["source_ip"]}
        for row in valid_flows[:20]
    ]
    line_endings = [
        "\r\n",
        "\r",
        "\v",
        "\f",
        "\x1c",
        "\x1d",
        "\x1e",
        "\x85",
        "\u2028",
        "\u2029",
        "\n\r",
    ]
    duplicate_log = make_log(40).encode()
    files = [
        *(
            ("twice.log", duplicate_log),
            ("twice.log", duplicate_log),
            ("../../up.log", make_log(30, "\r\n").encode()),
        ),
        ("odd.log", "\n".join(filter(None, _make_edge_case_log_lines())).encode()),
        ("ends.txt", "".join(make_log(1) + ending for ending in line_endings).encode()),
        (
            "latin.log",
            (log_line(url="/\xe9") + "\x85" + log_line() + "\n\n").encode("latin-1"),
        ),
        ("marked.log", ("\ufeff" + make_log(5)).encode()),
        ("surrogate.log", log_line().encode() + b"\xed\xa0\x80"),
        ("same.log", ((log_line() + "\n") * 7).encode()),
        *(
            ("one.log", make_log(1).encode()),
            ("null.log", None),
            ("empty", b""),
            ("blank", b"\n"),
        ),
        *(
            ("sheet.xlsx", rng.randbytes(200)),
            ("flows.csv ", csv_bytes(valid_flows[:3])),
        ),
        *(("flows.csv\n", b"a"), ("記録" * 100 + ".csv", csv_bytes(valid_flows[:30]))),
        ("feed.CSV", csv_bytes(valid_flows, pad=" ", line_end="\r\n")),
        ("infinite.csv", csv_bytes(edge_case_flows)),
        (
            "marked.csv",
            b"\xef\xbb\xbf\n\n"
            + csv_bytes(valid_flows[:9], line_end="\r")
            + b"1,2\r,\r \r",
        ),
        ("wide.csv", csv_bytes(flows_with_notes, wide_columns)),
        (
            "addresses.csv",
            csv_bytes(flows_with_both_ips, ("ip", "flow_iat_mean", "Source IP")),
        ),
        ("reordered.csv", csv_bytes(valid_flows[:9], tuple(HEADERS)[::-1])),
        ("header.csv", csv_bytes([])),
        ("long.csv", csv_bytes(valid_flows[:3]) + b"1,2,3,4,5,6,7,\n"),
        ("open.csv", csv_bytes(valid_flows[:3]) + b'1,"2""\n3,4\n'),
        ("latin.csv", csv_bytes(valid_flows[:3]) + b"\xe9\n"),
        *(
            ("null.csv", None),
            (".csv", b"\r\n"),
            ("quotes.csv", b'"a",b"\n1"2,"3"4\n""\n'),
        ),
        ("types.csv", b"a,b,c,d,e\n+1,9223372036854775808,1,nan\n -2 ,1,x, \n"),
    ]
    fuzz_tokens = ('"', '"', '""', ",", ",", "\n", "\r", "1", "a", " ")
    for _ in range(150):
        text = "".join(rng.choices(fuzz_tokens, k=rng.randrange(14)))
        files.append(("soup.csv", f"ip,Total Fwd Packets,c\n{text}".encode()))
    return files
