"""Row-by-row reference implementations used to verify the Spark jobs."""

import csv
import io
import math
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from flowsieve.operators.flows import FEATURES, HEADERS, SCAN_FEATURES
from tests.comparing import read_table_rows

_NUMBER_PATTERN = re.compile(
    r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*", re.A | re.I
)
_TIME_PATTERN = re.compile(
    r"\d\d?/\w{3}/\d{4}:\d\d?:\d\d?:\d\d? (Z|[+-]\d\d:?\d\d)", re.A
)
# The Combined Log Format.
_LOG_LINE_PATTERN = re.compile(
    r'(\S+) \S+ \S+ \[(.+?)\] "(\S+) (\S+) \S+" (\d{3}) (\S+) ".*?" "(.*?)"', re.A
)


def strip(text):
    return text.strip(" \t\n\v\f\r")


def parse_number(text):
    return float(text) if text and _NUMBER_PATTERN.fullmatch(text) else None


def features(row):
    """Return the five features as floats, or None if the row is not scorable."""
    values = tuple(parse_number(row.get(name)) for name in FEATURES)
    return None if None in values else values


def scan_point(row):
    return tuple(parse_number(row.get(name)) or 0.0 for name in SCAN_FEATURES)


def is_finite(point):
    return all(map(math.isfinite, point))


def training_rows(data_dir):
    rows = read_table_rows(data_dir, "labelled_flows")
    return [row for row in rows if row["label_name"] and features(row)]


def is_complete(row):
    return bool(features(row) and row["flow_duration"] and row["label_name"])


def request(line):
    """Parse a log line into its IP, UTC timestamp, URL and status. Return None if malformed."""
    match = _LOG_LINE_PATTERN.match(line or "")
    if not match or not _TIME_PATTERN.fullmatch(match[2]):
        return None
    try:
        local_time = datetime.strptime(match[2], "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    if abs(local_time.utcoffset()) > timedelta(hours=18):
        return None
    timestamp = local_time.astimezone(UTC).replace(tzinfo=None)
    return dict(ip=match[1], timestamp=timestamp, url=match[4], status=int(match[5]))


def logged_requests(data_dir):
    parsed = (
        (row, request(row["line_text"]))
        for row in read_table_rows(data_dir, "access_log")
    )
    return [row | fields for row, fields in parsed if fields]


def web_feature_vectors(requests):
    counts = Counter(row["ip"] for row in requests)
    return [(counts[row["ip"]], int(row["status"] >= 400)) for row in requests]


def most_common(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def minute_range(timestamps):
    minutes = [timestamp.replace(second=0) for timestamp in timestamps]
    if not minutes:
        return []
    first, step = min(minutes), timedelta(minutes=1)
    return [first + step * i for i in range((max(minutes) - first) // step + 1)]


class ReferenceUpload:
    """An uploaded file parsed with the standard library's line splitting and CSV reader."""

    def __init__(self, row):
        self.id = row["upload_id"]
        self.name = row["file_name"]
        self.is_csv = self.name.lower().endswith(".csv")
        self.mode = "network" if self.is_csv else "web"
        self.header = []
        self.records = []
        self.flows = []
        self.lines = []
        self.requests = []
        content = row["file_bytes"] or b""
        is_utf8 = content.decode(errors="replace").encode() == content
        self.encoding = "utf-8" if is_utf8 else "latin-1"
        self.readable = is_utf8 or not self.is_csv
        if self.is_csv and is_utf8:
            self._read_csv(content.decode("utf-8-sig"))
        elif not self.is_csv:
            self.lines = content.decode(self.encoding).splitlines()
            self.requests = list(filter(None, map(request, self.lines)))
        self.points = list(map(scan_point, self.flows)) or web_feature_vectors(
            self.requests
        )
        self.refused = not self.points or not all(map(is_finite, self.points))

    def column(self, name):
        return [record[self.header.index(name)] for record in self.records]

    def _read_csv(self, text):
        # Append a sentinel line to detect an unterminated quote, which would consume it.
        *rows, last = filter(None, csv.reader(io.StringIO(text + "\nEND", newline="")))
        self.readable = last == ["END"] and all(
            len(row) <= len(rows[0]) for row in rows
        )
        if self.readable and rows:
            self.header = list(map(strip, rows[0]))
            self.records = [
                row + [""] * (len(self.header) - len(row)) for row in rows[1:]
            ]
            indices = {
                n: self.header.index(h) for n, h in HEADERS.items() if h in self.header
            }
            self.flows = [
                {n: record[i] for n, i in indices.items()} for record in self.records
            ]


def uploads(data_dir):
    return [ReferenceUpload(row) for row in read_table_rows(data_dir, "uploads")]


class ReferenceModel:
    """A saved classifier evaluated by traversing each tree node by node."""

    def __init__(self, model_row, trees):
        self.id = model_row["model_id"]
        self.labels = model_row["label_names"]
        model_trees = sorted(
            group_by(trees, "model_id")[self.id], key=lambda tree: tree["tree_no"]
        )
        self.weights = [tree["tree_weight"] for tree in model_trees]
        self.trees = [
            {node["node_no"]: node for node in tree["nodes"]} for tree in model_trees
        ]

    def leaves(self, values):
        for nodes in self.trees:
            node = nodes[1]
            while node["feature_no"] is not None:
                value = values[node["feature_no"]]
                categories = node.get("left_categories")
                go_left = (
                    value in categories if categories else value <= node["threshold"]
                )
                node = nodes[2 * node["node_no"] + (not go_left)]
            yield node

    def margin(self, values):
        outputs = (leaf["node_value"] for leaf in self.leaves(values))
        return round(
            sum(weight * value for weight, value in zip(self.weights, outputs)), 9
        )

    def label(self, values):
        return self.labels[self.margin(values) > 0]

    def flags(self, row):
        return bool(features(row)) and self.label(features(row)) == "DDoS"


def saved_models(data_dir):
    """Return the saved models ordered by save time, with the current model last."""
    trees = read_table_rows(data_dir, "model_trees")
    model_rows = sorted(
        read_table_rows(data_dir, "saved_models"),
        key=lambda m: (m["saved_at"], m["model_id"]),
    )
    return [ReferenceModel(row, trees) for row in model_rows]


def average_path_length(n_rows):
    if n_rows <= 2:
        return n_rows - 1
    return 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows


def isolation_score(trees, point):
    """Return a point's anomaly score. Each tree maps node IDs to (feature, threshold, n_rows)."""
    total_path_length = 0
    for nodes in trees:
        node_id = 1
        while nodes[node_id][0] is not None:
            node_id = 2 * node_id + (point[nodes[node_id][0]] > nodes[node_id][1])
        total_path_length += (
            node_id.bit_length() - 1 + average_path_length(nodes[node_id][2])
        )
    norm = average_path_length(trees[0][1][2])
    return 2 ** (-total_path_length / len(trees) / norm) if norm else 0.5


def reference_isolation_scores(points, n_trees=400):
    """Score each distinct point with a large, recursively built isolation forest."""
    rng = random.Random(5)
    sample_size = min(256, len(points))

    def build_tree(rows, node_id):
        ranges = [(min(column), max(column)) for column in zip(*rows)]
        splittable_features = [i for i, (low, high) in enumerate(ranges) if low < high]
        if not splittable_features or node_id.bit_length() > math.ceil(
            math.log2(sample_size)
        ):
            return {node_id: (None, None, len(rows))}
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(*ranges[feature])
        left = build_tree(
            [row for row in rows if row[feature] <= threshold], 2 * node_id
        )
        right = build_tree(
            [row for row in rows if row[feature] > threshold], 2 * node_id + 1
        )
        return {node_id: (feature, threshold, len(rows))} | left | right

    trees = [build_tree(rng.sample(points, sample_size), 1) for _ in range(n_trees)]
    return {point: isolation_score(trees, point) for point in set(points)}


def components(links):
    """Map each node to the smallest node in its connected component."""
    groups = {}
    for edge in links:
        merged = set(edge).union(*(groups.get(node, ()) for node in edge))
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
