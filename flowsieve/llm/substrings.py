"""Substring deduplication: remove every long passage that occurs more than once in a corpus.

Every word window starts as a duplicate candidate. Unique windows are filtered out in two stages:

1. Recompression assigns each window an anchor, a high-level symbol shared by identical windows.
   Adjacent windows often share an anchor. If an anchor occurs only once, its windows are unique.
2. Windows with repeated anchors are verified with a 128-bit digest of their words. If a digest
   occurs only once, its window is unique. The remaining windows are duplicates.

Finding unique keys only needs aggregates that support map-side combining. Symbols and digests are
never used as join keys, so even a passage found in a third of all documents creates no hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flowsieve.functions.names import column
from flowsieve.functions.numbers import floor_div
from flowsieve.llm import ragged
from flowsieve.llm.frames import Columns, map_text_chunks, text_bytes, make_text_udf
from flowsieve.llm.recompression import window_anchors
from flowsieve.llm.words import SPANS_TYPE, Words

# Rows are keyed by id and text. Rows that match on both get the same result.
_ROW_KEY = ["id_hash", "text_hash"]
# A span's length never exceeds the window size, so its start and length pack into one integer.
_LOCATION_SCHEMA = "span bigint, id_hash bigint, text_hash int"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, deduplicated text, `n_words`, `n_removed` and `removed_spans`.

    Words are split on ASCII whitespace. A word is removed if it is in a window of `window_words`
    consecutive words that also occurs elsewhere, in the same text or another. Duplicates are
    detected on the original input, and all occurrences are removed, including the first. Whitespace
    in the remaining text is preserved.

    Null texts have no words and stay null; texts shorter than a window are unchanged. Duplicate
    rows count as separate occurrences. Null and duplicate ids are passed through, and other columns
    are ignored. Texts are searched in full regardless of length. Empty input returns an empty result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    df = docs.select(
        column(id_column).alias("id"), text_bytes(text_column)
    ).withColumns({"id_hash": F.xxhash64("id"), "text_hash": F.hash("text")})
    anchors = map_text_chunks(
        df,
        partial(_anchor_occurrences, window=window_words),
        f"anchor bigint, {_LOCATION_SCHEMA}",
    )
    df = _with_unique_spans(df, "by_anchor", anchors.groupBy("anchor"), window_words)
    digests = map_text_chunks(
        df,
        partial(_hash_candidate_windows, window=window_words),
        f"high bigint, low bigint, {_LOCATION_SCHEMA}",
    )
    df = _with_unique_spans(
        df, "by_digest", digests.groupBy("high", "low"), window_words
    )

    dedup_udf = make_text_udf(
        partial(_remove_duplicate_spans, window=window_words),
        f"rest binary, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}",
    )
    result = df.select(
        "id", "text", F.inline(F.array(dedup_udf("text", "by_anchor", "by_digest")))
    )
    return result.select(
        F.col("id").alias(id_column),
        F.when(F.isnotnull("text"), F.col("rest").cast("string")).alias(text_column),
        "n_words",
        "n_removed",
        "removed_spans",
    )


def _with_unique_spans(
    df: DataFrame, output_column: str, grouped: GroupedData, window: int
) -> DataFrame:
    """Add a column listing each row's spans of window starts whose key occurs only once."""
    key_counts = grouped.agg(
        F.min("span").alias("span"),
        F.count("*").alias("n_places"),
        *(F.min(name).alias(name) for name in _ROW_KEY),
    )

    def unpack_span(span: Column) -> Column:
        start = floor_div(span, window)
        return F.struct(start.alias("start"), (start + span % window + 1).alias("stop"))

    unique_by_row = key_counts.filter(F.col("n_places") == 1).groupBy(*_ROW_KEY)
    unique_spans = unique_by_row.agg(
        F.transform(F.collect_list("span"), unpack_span).alias(output_column)
    )
    return df.join(unique_spans, _ROW_KEY, "left")


def _anchor_occurrences(
    chunks: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Emit one row per span of consecutive window starts that share an anchor occurrence."""
    for chunk in chunks:
        words = Words(chunk["text"])
        codes, vocab = words.encode()
        vocab_bytes = vocab.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)
        # Texts can be concatenated for recompression because an anchor depends only on its window.
        anchors, positions = window_anchors(word_hashes[codes], window)
        starts = words.window_starts(window)
        if len(starts):
            anchors = anchors[starts]
            positions = positions[starts]
            is_boundary = (
                (np.diff(anchors) != 0)
                | (np.diff(positions) != 0)
                | (np.diff(starts) != 1)
            )
            boundaries = np.flatnonzero(np.pad(is_boundary, 1, constant_values=True))
            run_starts = boundaries[:-1]
            location = _place(
                chunk, words, starts[run_starts], np.diff(boundaries), window
            )
            yield {"anchor": anchors[run_starts].view(np.int64), **location}


def _hash_candidate_windows(
    chunks: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for chunk in chunks:
        words = Words(chunk["text"])
        starts = _candidate_starts(words, window, chunk["by_anchor"])
        digests = np.fromiter(
            map(xxh3_128_digest, words.phrases(starts, starts + window)), "S16"
        )
        high, low = digests.view(np.int64).reshape(-1, 2).T
        yield {"high": high, "low": low, **_place(chunk, words, starts, 1, window)}


def _remove_duplicate_spans(
    texts: pa.Array, *cleared: pa.ListArray, window: int
) -> Columns:
    words = Words(texts)
    starts = _candidate_starts(words, window, *cleared)
    duplicate_mask = ragged.spans_to_mask(starts, starts + window, len(words))
    return {
        "rest": words.texts_without(duplicate_mask),
        "n_words": words.counts,
        "n_removed": words.count(duplicate_mask),
        "removed_spans": words.spans(duplicate_mask),
    }


def _candidate_starts(words: Words, window: int, *cleared: pa.ListArray) -> np.ndarray:
    starts = words.window_starts(window)
    for unique_spans in cleared:
        starts = starts[~words.marked_by(unique_spans)[starts]]
    return starts


def _place(
    chunk: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    window: int,
) -> Columns:
    text_idx = words.text_of(starts)
    row_key = {name: chunk[name].take(text_idx) for name in _ROW_KEY}
    return {"span": (starts - words.bounds[text_idx]) * window + lengths - 1, **row_key}
