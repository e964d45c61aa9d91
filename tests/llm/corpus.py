"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from flowsieve.sources.storage import create_small_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "id row node Score size rank hits n_words n_tokens n_replaced fingerprint component_id weight "
    "target label count _slice _key_hash content payload digest a.b"
).split()


def random_text(seed, n_words, n_distinct=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def edge_case_documents():
    """Return rows with nulls, blanks, unusual whitespace, Unicode, duplicate rows/IDs and long text."""
    duplicate_row = (905, random_text("repeated", 60))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "Ünï cödé İ ÀB\x1fc 字字 😀 \x00 end"),
        (904, "One"),
        duplicate_row,
        duplicate_row,
        (906, random_text("first under its id", 50)),
        (906, random_text("second under its id", 50)),
        (None, random_text("without an id", 45)),
        (None, None),
        (-907, random_text("long", 70_000)),
    ]


def create_documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_small_table(spark, rows, schema).repartition(3)


def with_clashing_columns(frame):
    extra_columns = [name for name in CLASHING_NAMES if name not in frame.columns]
    return frame.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def component_ids(ids, links):
    """Return the smallest non-null ID in each row's connected component. Links are index pairs."""
    groups = [{i} for i in range(len(ids))]
    for src, dst in links:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            for i in groups[dst]:
                groups[i] = groups[src]
    non_null_ids = ([ids[i] for i in group if ids[i] is not None] for group in groups)
    return [min(group, default=None) for group in non_null_ids]
