"""Text scoring with a class-based neural language model whose vocabulary grows with the corpus.

A token's probability is P(class | context) * P(token | class). The end-of-sequence (EOS) token and
the most frequent words have singleton classes; all other words are bucketed by suffix. A
log-bilinear model predicts the class. Within-class probabilities come from exact counts of every
word, with a slot per class for unseen words, so the probabilities sum to 1.

Word counts are stored in a table. The most frequent words, up to a size limit in bytes, are
broadcast, which also removes the hot keys from the join that looks up rare words.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.names import column
from flowsieve.llm import ragged
from flowsieve.llm.frames import (
    Columns,
    PortableBroadcast,
    map_text_chunks,
    text_bytes,
    make_text_udf,
)
from flowsieve.llm.learning import Adam
from flowsieve.llm.log_bilinear import CONTEXT_SIZE, LogBilinearModel
from flowsieve.llm.words import Words
from flowsieve.operators.lookup import Lookup
from flowsieve.sources.storage import materialize

SMOOTHING = 0.1
# Class 0 is EOS, followed by the suffix buckets and then the singleton classes.
N_SUFFIX_BUCKETS = 128
N_SINGLETON_CLASSES = 383
MAX_FREQUENT_BYTES = 8 * 1024**2
# Each round lists its shards of the texts (out of 16) and its learning rate. Short early rounds
# align the tasks on a common embedding space, so their parameters can be averaged in later rounds.
ROUNDS = ((range(0, 1), 0.03), (range(1, 4), 0.01), (range(4, 16), 0.003))

_ENTRY_BYTES = 16


@dataclass(frozen=True)
class _Vocabulary:
    """The frequent words and their counts, in descending frequency, plus corpus-wide totals."""

    words: pa.Array
    counts: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int
    class_mass: np.ndarray

    def read(self, texts: pa.Array) -> "_Tokens":
        words = Words(texts, lower=True)
        codes, distinct = words.encode()
        rank = pc.index_in(distinct, self.words).fill_null(len(self.words)).to_numpy()
        is_singleton = rank < min(N_SINGLETON_CLASSES, len(self.words))
        classes = 1 + np.where(
            is_singleton, N_SUFFIX_BUCKETS + rank, _hash_suffixes(distinct)
        )
        # Each text is left-padded with CONTEXT_SIZE EOS tokens and followed by one.
        starts = words.bounds[:-1] + CONTEXT_SIZE * np.arange(1, len(texts) + 1)
        symbols = np.zeros(len(words) + CONTEXT_SIZE * len(texts) + 1, np.int64)
        symbols[ragged.concat_ranges(starts, words.counts)] = classes[codes]
        return _Tokens(
            words, rank[codes], symbols, ragged.concat_ranges(starts, words.counts + 1)
        )


@dataclass(frozen=True)
class _Tokens:
    """Tokenized texts: words, their frequency ranks, and all token `positions` in `symbols`."""

    words: Words
    ranks: np.ndarray
    symbols: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A word-level model that splits on ASCII whitespace, lowercases A-Z and appends EOS."""

    word_counts: Lookup
    vocabulary: _Vocabulary
    network: LogBilinearModel

    @classmethod
    def fit(
        cls, docs: DataFrame, text_column: str = "text", seed: int = 0
    ) -> "LanguageModel":
        """Count all words and train for one epoch, averaging parameters across tasks.

        Null text is treated as empty, and duplicate rows are counted each time. With empty input,
        every token is unknown. Counts are exact; the network depends slightly on the partitioning.
        """
        texts = docs.select(text_bytes(text_column))
        chunk_counts = map_text_chunks(
            texts, _count_words, "word binary, ending int, n bigint"
        )
        counts = chunk_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
        counts = Lookup.build(counts, ["word"], "n")
        vocabulary = _build_vocabulary(counts.table)
        broadcast_vocab = PortableBroadcast(docs.sparkSession, vocabulary)
        network = LogBilinearModel(
            vocabulary.class_mass / vocabulary.class_mass.sum(), seed
        )
        for round_idx, (shards, rate) in enumerate(ROUNDS):
            train_df = texts.filter(F.pmod(F.xxhash64("text"), F.lit(16)).isin(*shards))
            train_fn = partial(
                _learn, broadcast_vocab, network, rate, (seed, round_idx)
            )
            params = map_text_chunks(
                train_df, train_fn, "place int, value double, n_tokens bigint"
            )
            weighted_mean = F.sum(F.col("value") * F.col("n_tokens")) / F.sum(
                "n_tokens"
            )
            averaged = (
                params.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
            )
            if len(averaged):
                network.parameters = averaged.sort_by("place")["value"].to_numpy()
        return cls(counts, vocabulary, network)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, `n_tokens`, `n_known` and two log10 probabilities of its text.

        `score` comes from the model and `base_score` from a smoothed unigram baseline. Null or
        empty text is scored as a single EOS token. Texts are never truncated. Every input row gets
        an output row, even with a null or duplicate id. Other columns are ignored. Empty input
        produces an empty result.
        """
        broadcast_vocab = PortableBroadcast(docs.sparkSession, self.vocabulary)
        score_frequent = make_text_udf(
            partial(_score_frequent, broadcast_vocab, self.network),
            "n_tokens bigint, n_known bigint, log_counts double, log_classes double, "
            "rare array<binary>",
        )
        partial_scores = materialize(
            docs.select(
                column(id_column).alias("id"),
                F.inline(F.array(score_frequent(text_bytes(text_column)))),
            ).withColumn("row_no", F.monotonically_increasing_id())
        )
        # Rare words were scored as unseen, so correct the scores of those in the counts table.
        rare_words = partial_scores.select("row_no", F.explode("rare").alias("word"))
        corrections = (
            self.word_counts.attach(rare_words, spread_by=["row_no"])
            .groupBy("row_no")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
        total_mass = self.vocabulary.n_tokens + SMOOTHING * (
            self.vocabulary.n_distinct + 1
        )
        return partial_scores.join(corrections, "row_no", "left").select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            (log_counts + F.col("log_classes")).alias("score"),
        )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into a suffix bucket."""
    data, offsets = ragged.flat_bytes(words)
    last_idx = offsets[1:] - 1
    hashes = ragged.hash_pairs(
        data[np.maximum(last_idx - 1, offsets[:-1])], data[last_idx]
    )
    return (hashes % N_SUFFIX_BUCKETS).astype(np.int32)


def _count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the word counts of each chunk, representing EOS as the empty word."""
    for chunk in chunks:
        codes, distinct = Words(chunk["text"], lower=True).encode()
        yield {
            "word": distinct,
            "ending": _hash_suffixes(distinct),
            "n": np.bincount(codes),
        }
        yield {"word": [b""], "ending": [-1], "n": [len(chunk)]}


def _build_vocabulary(counts: DataFrame) -> _Vocabulary:
    words = counts.filter(F.col("ending") >= 0)
    frequent = words.filter(F.col("n") >= _min_frequent_count(words)).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    totals = counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    n_tokens, n_distinct = np.zeros((2, 1 + N_SUFFIX_BUCKETS), np.int64)
    for bucket, token_count, distinct_count in totals:
        n_tokens[1 + bucket], n_distinct[1 + bucket] = token_count, distinct_count

    # Each suffix bucket reserves a slot for unseen words and excludes words in singleton classes.
    mass = n_tokens + SMOOTHING * np.append(1, n_distinct[1:] + 1)
    singleton_mass = frequent["n"][:N_SINGLETON_CLASSES].to_numpy() + SMOOTHING
    np.subtract.at(
        mass, 1 + frequent["ending"][:N_SINGLETON_CLASSES].to_numpy(), singleton_mass
    )
    return _Vocabulary(
        words=frequent["word"].combine_chunks().cast(pa.large_binary()),
        counts=frequent["n"].to_numpy(),
        n_texts=int(n_tokens[0]),
        n_tokens=int(n_tokens.sum()),
        n_distinct=int(n_distinct.sum()),
        class_mass=np.append(mass, singleton_mass),
    )


def _min_frequent_count(words: DataFrame) -> float:
    """Return the lowest count cutoff at which the frequent words fit in `MAX_FREQUENT_BYTES`."""
    by_count = words.groupBy("n").agg(
        F.sum(F.length("word") + _ENTRY_BYTES).alias("n_bytes")
    )
    top = (
        by_count.orderBy(F.desc("n"))
        .limit(MAX_FREQUENT_BYTES // _ENTRY_BYTES)
        .toArrow()
    )
    cutoffs = top["n"].to_numpy()[
        np.cumsum(top["n_bytes"].to_numpy()) <= MAX_FREQUENT_BYTES
    ]
    return int(cutoffs[-1]) if len(cutoffs) else math.inf


def _learn(
    vocabulary: PortableBroadcast[_Vocabulary],
    start: LogBilinearModel,
    rate: float,
    seed: tuple[int, ...],
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Train a copy of the network on one partition and yield its parameters."""
    network, n_tokens = copy.deepcopy(start), 0
    optimizer = Adam(network.weights)
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    for chunk in chunks:
        tokens = vocabulary.value.read(chunk["text"])
        network.learn(tokens.symbols, tokens.positions, optimizer, rate, rng)
        n_tokens += len(tokens.positions)
    if n_tokens:
        params = network.parameters
        indices = np.arange(len(params))
        yield {
            "place": indices,
            "value": params,
            "n_tokens": np.full_like(indices, n_tokens),
        }


def _score_frequent(
    shared: PortableBroadcast[_Vocabulary], network: LogBilinearModel, texts: pa.Array
) -> Columns:
    """Compute each text's log-score terms, provisionally treating its `rare` words as unseen."""
    vocabulary = shared.value
    tokens = vocabulary.read(texts)
    words = tokens.words
    is_rare = tokens.ranks == len(vocabulary.words)
    n_rare = words.count(is_rare)
    log_counts = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)[tokens.ranks]
    log_eos_count = math.log10(vocabulary.n_texts + SMOOTHING)
    log_classes = network.log_probabilities(
        tokens.symbols, tokens.positions
    ) / math.log(10)
    log_classes -= np.log10(vocabulary.class_mass)[tokens.symbols[tokens.positions]]
    return {
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_rare + (vocabulary.n_texts > 0),
        "log_counts": ragged.segment_sums(log_counts, words.counts) + log_eos_count,
        "log_classes": ragged.segment_sums(log_classes, words.counts + 1),
        "rare": ragged.list_array(
            words.array.filter(is_rare), ragged.lengths_to_offsets(n_rare)
        ),
    }
