"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set. Tasks look up the hash of every document
n-gram and verify each match word by word. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import total
from flowsieve.functions.names import column
from flowsieve.llm import ragged
from flowsieve.llm.frames import (
    Columns,
    PortableBroadcast,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from flowsieve.llm.words import NON_PUNCTUATION, SPANS_TYPE, Words
from flowsieve.sources.storage import materialize

# Benchmark text size per broadcast. The resulting hash set is about 15 times as large.
MAX_INDEXED_BYTES = 8 * 1024**2


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_hit`, word-level `hit_spans` and the sorted matching `item_ids`.

    `benchmark` has `item_id` and `text` columns. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is `window_words` consecutive words of an item, or
    the whole item if it is shorter. A word is a hit if any matching window covers it.

    A benchmark too large for one broadcast is partitioned, with one corpus scan per partition.

    Null texts and texts without words never match, in either input. Rows are evaluated
    independently, regardless of length or duplicates. Item IDs are deduplicated; items with a null
    ID produce hits but are not listed. Existing columns with the output names are overwritten. An
    empty benchmark produces no hits, and an empty corpus produces an empty result.
    """
    hits_df = _with_hits(docs, benchmark, window_words, text_column)
    return with_struct_fields(hits_df, F.col("hits"), keep="row")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows with any hit under `mark_contamination`, leaving the other rows unchanged."""
    hits_df = _with_hits(docs, benchmark, window_words, text_column)
    return hits_df.where(F.col("hits.n_hit") == 0).select("row.*")


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
) -> DataFrame:
    """Remove the words flagged by `mark_contamination`, keeping all rows. Null texts stay null."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
        words = _normalize_words(texts)
        return {"text": words.texts_without(words.marked_by(spans))}

    hits_df = _with_hits(docs, benchmark, window_words, text_column)
    text = F.col("row")[text_column]
    cleaned = make_text_udf(remove_spans, "text binary")(
        text_bytes(text), "hits.hit_spans"
    )["text"]
    cleaned = F.when(text.isNotNull(), cleaned.cast("string")).alias(text_column)
    return with_struct_fields(hits_df, F.struct(cleaned), keep="row").select(
        *map(column, docs.columns)
    )


@dataclass(frozen=True)
class _WindowSet:
    """Inverted index from distinct fixed-length windows (rows of word IDs) to benchmark items."""

    windows: np.ndarray
    seed: int
    hashes: pd.Index
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def build(
        cls, word_ids: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        occurrences = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        windows, first_idx, window_idx = np.unique(
            occurrences, axis=0, return_index=True, return_inverse=True
        )
        window_idx, items = ragged.distinct_pairs(window_idx, items)
        # On a hash collision, retry with the next seed.
        for seed in count():
            hashes = pd.Index(_window_hashes(word_ids, starts[first_idx], length, seed))
            if hashes.is_unique:
                return cls(
                    windows,
                    seed,
                    hashes,
                    items,
                    ragged.lengths_to_offsets(np.bincount(window_idx)),
                )

    @property
    def length(self) -> int:
        return self.windows.shape[1]

    def find(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions that match a window in the set, and those windows' indices."""
        window_idx = self.hashes.get_indexer(
            _window_hashes(word_ids, starts, self.length, self.seed)
        )
        starts = starts[window_idx >= 0]
        window_idx = window_idx[window_idx >= 0]
        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_match &= word_ids[starts + offset] == self.windows[window_idx, offset]
        return starts[is_match], window_idx[is_match]

    def items_by_text(self, texts: np.ndarray, window_idx: np.ndarray) -> np.ndarray:
        """Expand (text, window) matches into a two-row array of text indices and item indices."""
        texts, window_idx = ragged.distinct_pairs(texts, window_idx)
        starts = self.item_bounds[window_idx]
        n_items = self.item_bounds[window_idx + 1] - starts
        return np.stack(
            [
                np.repeat(texts, n_items),
                self.items[ragged.concat_ranges(starts, n_items)],
            ]
        )


class _BenchmarkIndex:
    """N-gram index of benchmark items, with words encoded as vocabulary IDs."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].combine_chunks()
        words = _normalize_words(items["text"].combine_chunks())
        word_ids, self.vocabulary = words.encode()
        lengths = np.minimum(words.counts, window_words)
        self.window_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            starts = ragged.concat_ranges(words.bounds[:-1], n_windows)
            item_idx = ragged.segment_ids(n_windows)
            self.window_sets.append(
                _WindowSet.build(word_ids, starts, item_idx, length)
            )

    def scan(self, texts: pa.Array, previous_spans: pa.ListArray) -> Columns:
        """Find the hits in each text and merge them with spans from prior benchmark partitions."""
        words = _normalize_words(texts)
        word_ids, batch_vocab = words.encode()
        word_ids = (
            pc.index_in(batch_vocab, self.vocabulary).fill_null(-1).to_numpy()[word_ids]
        )
        oov_cumsum = ragged.lengths_to_offsets(word_ids < 0)
        hit_mask = words.marked_by(previous_spans)
        matches = [np.empty((2, 0), np.int64)]
        for window_set in self.window_sets:
            starts = words.window_starts(window_set.length)
            all_in_vocab = oov_cumsum[starts] == oov_cumsum[starts + window_set.length]
            starts, window_idx = window_set.find(word_ids, starts[all_in_vocab])
            hit_mask |= ragged.spans_to_mask(
                starts, starts + window_set.length, len(words)
            )
            matches.append(window_set.items_by_text(words.text_of(starts), window_idx))
        text_idx, item_idx = ragged.distinct_pairs(*np.hstack(matches))
        item_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return {
            "n_words": words.counts,
            "n_hit": words.count(hit_mask),
            "hit_spans": words.spans(hit_mask),
            "item_ids": ragged.list_array(self.item_ids.take(item_idx), item_offsets),
        }


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, text_column: str
) -> DataFrame:
    """Return each document's original columns in a `row` struct and its matches in `hits`."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    schema = f"n_words: bigint, n_hit: bigint, hit_spans: {SPANS_TYPE}, item_ids: array<{id_type}>"
    schema = f"struct<{schema}>"
    df = docs.select(F.struct("*").alias("row"), F.lit(None).cast(schema).alias("hits"))
    for partition_idx, items in enumerate(_partition_benchmark(benchmark)):
        index = PortableBroadcast(
            docs.sparkSession, _BenchmarkIndex(items, window_words)
        )
        # Materialize between passes so each task holds only one benchmark partition at a time.
        df = materialize(df) if partition_idx else df
        df = df.withColumn(
            "hits", _accumulate_hits(index, F.col("row")[text_column], schema)
        )
    return df


def _accumulate_hits(
    index: PortableBroadcast[_BenchmarkIndex], text: Column, schema: str
) -> Column:
    scan_udf = make_text_udf(
        lambda texts, spans: index.value.scan(texts, spans), schema
    )
    hits = scan_udf(text_bytes(text), "hits.hit_spans")
    item_ids = F.array_union(hits["item_ids"], F.coalesce("hits.item_ids", F.array()))
    return hits.withField("item_ids", F.sort_array(F.array_compact(item_ids)))


def _partition_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Deduplicate and hash-partition items into tables of up to roughly `MAX_INDEXED_BYTES`."""
    items = benchmark.select("item_id", text_bytes("text")).distinct()
    n_bytes = items.select(total(F.coalesce(F.length("text"), F.lit(0)) + 16)).first()[
        0
    ]
    n_partitions = max(1, math.ceil(n_bytes / MAX_INDEXED_BYTES))
    partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
    return (items.where(partition_id == i).toArrow() for i in range(n_partitions))


def _normalize_words(texts: pa.Array) -> Words:
    return Words(texts, NON_PUNCTUATION, lower=True)


def _window_hashes(
    word_ids: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.int64)
    for offset, factor in enumerate(
        ragged.hash_pairs(np.arange(1, length + 1), seed).view(np.int64)
    ):
        hashes += word_ids[starts + offset] * factor
    return hashes
