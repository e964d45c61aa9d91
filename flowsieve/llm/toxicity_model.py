"""A recurrent neural network text classifier over sliding windows of words.

Each word is represented by its own embedding and the sum of its character n-gram embeddings, which
generalises to inflections and misspellings. Window scores are max-pooled per text, and training
backpropagates through the highest-scoring window, so only document-level labels are needed.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from flowsieve.llm import ragged
from flowsieve.llm.frames import iter_chunk_slices
from flowsieve.llm.learning import Adam, scatter_add
from flowsieve.llm.recurrent_network import (
    ForwardPass,
    Weights,
    initial_weights,
    sigmoid,
)
from flowsieve.llm.words import NON_PUNCTUATION, Words

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
# Character n-gram lengths are in UTF-8 bytes, with a boundary marker at each end of the word.
NGRAM_LENGTHS = (4, 5, 6)
# Vocabulary size limit and minimum document frequency for word and n-gram embeddings.
MAX_FEATURES = 500_000
MIN_TEXTS_PER_FEATURE = 3
EMBEDDING_DIM = 8
HIDDEN_SIZE = 16

TEXTS_PER_STEP = 32
NETWORK_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.3
EMBEDDING_WEIGHT_DECAY = 0.0005
MAX_EMBEDDING_STEP = 0.1
# Training noise makes the network ignore low-magnitude embeddings, which are numerous in long texts.
INPUT_NOISE = 0.3
# Freeze embeddings for this initial fraction of training so early network errors don't affect them.
EMBEDDING_FREEZE_FRACTION = 0.25
# A feature gets a nonzero initial weight only if overrepresented in toxic texts by five sigma.
MIN_DEVIANCE = 5**2

_WINDOWS_PER_PASS = 512
_BYTES_PER_COUNT = 1536 * 1024


class _Windows:
    """Sliding windows over a batch of texts, with the features of their distinct words.

    `features` holds one hash per distinct word, followed by the n-gram hashes grouped by length.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts, NON_PUNCTUATION, lower=True)
        self._codes, vocab = words.encode()
        self._n_words = words.counts
        max_offsets = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.per_text = np.where(
            words.counts > 0, -(-max_offsets // WINDOW_STRIDE) + 1, 0
        )
        self.text_no = ragged.segment_ids(self.per_text)
        # Align the last window with the end of the text.
        offsets = np.minimum(
            ragged.concat_ranges(0, self.per_text) * WINDOW_STRIDE,
            max_offsets[self.text_no],
        )
        self._starts = words.bounds[self.text_no] + offsets
        self._stops = words.bounds[self.text_no + 1]
        self.features, self.n_grams = _extract_features(vocab)

    def __len__(self) -> int:
        return len(self.text_no)

    def codes(self, window_idx: slice | np.ndarray) -> np.ndarray:
        """Return the word id at each time step of the given windows, padding short texts with -1."""
        positions = self._starts[window_idx] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self._stops[window_idx],
            self._codes.take(positions, mode="clip"),
            -1,
        )

    def texts_per_feature(self) -> pd.Series:
        """Return the document frequency of each feature."""
        text_idx, codes = ragged.distinct_pairs(
            ragged.segment_ids(self._n_words), self._codes
        )
        feature_to_word = np.append(
            np.arange(len(self.n_grams)),
            np.tile(ragged.segment_ids(self.n_grams), len(NGRAM_LENGTHS)),
        )
        feature_ids, features = pd.factorize(
            self.features[np.argsort(feature_to_word, kind="stable")]
        )
        n_features = 1 + len(NGRAM_LENGTHS) * self.n_grams
        occurrences = feature_ids[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(n_features)[codes], n_features[codes]
            )
        ]
        _, occurrences = ragged.distinct_pairs(
            np.repeat(text_idx, n_features[codes]), occurrences
        )
        return pd.Series(np.bincount(occurrences), features, np.float32).sort_index()


@dataclass(frozen=True)
class ToxicityModel:
    """A recurrent toxicity classifier.

    `vectors` holds one embedding per entry in `features`, plus a final zero row for
    out-of-vocabulary features.
    """

    features: pd.Index
    vectors: np.ndarray
    network: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int
    ) -> "ToxicityModel":
        """Train on class-balanced batches. Texts with no words contribute no gradient.

        If either class is missing, return a model that predicts a constant.
        """
        rng = np.random.default_rng(seed)
        network = initial_weights(2 * EMBEDDING_DIM, HIDDEN_SIZE, rng)
        clean, toxic = class_indices = [
            np.flatnonzero(labels == label) for label in (0, 1)
        ]
        if not (len(clean) and len(toxic)):
            network["output_bias"] += np.log((len(toxic) + 1) / (len(clean) + 1))
            return cls(
                pd.Index([], np.int64),
                np.zeros((1, EMBEDDING_DIM), np.float32),
                network,
            )

        log_ratios = _initial_log_count_ratios(texts, labels)
        model = cls(
            log_ratios.index,
            np.zeros((len(log_ratios) + 1, EMBEDDING_DIM), np.float32),
            network,
        )
        model.vectors[:-1, 0] = log_ratios / 2
        optimiser = Adam(network)
        for step in range(n_steps):
            batch = np.concatenate(
                [rng.choice(indices, TEXTS_PER_STEP // 2) for indices in class_indices]
            )
            windows = _Windows(texts.take(batch))
            if len(windows):
                model._learn(windows, labels[batch], optimiser, step / n_steps, rng)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
        windows = _Windows(texts)
        inputs = self._inputs(
            self.features.get_indexer(windows.features), windows.n_grams
        )
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.text_no, self._logits(windows, inputs))
        return sigmoid(max_logits)

    def _inputs(self, feature_ids: np.ndarray, n_grams: np.ndarray) -> np.ndarray:
        """Build the input vector for each distinct word, plus a final zero row for padding."""
        word_ids, ngram_ids = np.split(feature_ids, [len(n_grams)])
        ids_by_length = np.split(ngram_ids, len(NGRAM_LENGTHS))
        ngram_vectors = sum(self.vectors.take(ids, axis=0) for ids in ids_by_length)
        subword_vectors = np.add.reduceat(
            ngram_vectors, ragged.lengths_to_offsets(n_grams)[:-1]
        ) * _ngram_scale(n_grams)
        return np.pad(
            np.hstack([self.vectors.take(word_ids, axis=0), subword_vectors]),
            ((0, 1), (0, 0)),
        )

    def _forward(self, inputs: np.ndarray, codes: np.ndarray) -> ForwardPass:
        return ForwardPass(self.network, inputs.take(codes, axis=0).mT, codes >= 0)

    def _logits(self, windows: _Windows, inputs: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            logits[batch] = self._forward(inputs, windows.codes(batch)).logits
        return logits

    def _learn(
        self,
        windows: _Windows,
        labels: np.ndarray,
        optimiser: Adam,
        progress: float,
        rng: np.random.Generator,
    ) -> None:
        feature_ids = self.features.get_indexer(windows.features)
        inputs = self._inputs(feature_ids, windows.n_grams)
        inputs[:-1] += INPUT_NOISE * rng.standard_normal(inputs[:-1].shape, np.float32)
        logit_order = np.lexsort((self._logits(windows, inputs), windows.text_no))
        top_windows = logit_order[np.cumsum(windows.per_text[windows.per_text > 0]) - 1]

        codes = windows.codes(top_windows)
        lr_scale = min(1.0, 2 * (1 - progress))
        forward = self._forward(inputs, codes)
        d_logits = (
            sigmoid(forward.logits) - labels[windows.text_no[top_windows]]
        ).astype(np.float32)
        d_network, d_steps = forward.gradients(d_logits)
        optimiser.step(d_network, NETWORK_LEARNING_RATE * lr_scale)
        if progress >= EMBEDDING_FREEZE_FRACTION:
            d_steps = d_steps.mT.reshape(codes.size, -1)
            d_inputs = scatter_add(codes.ravel() % len(inputs), d_steps, len(inputs))
            d_words, d_subwords = np.hsplit(d_inputs[:-1], 2)
            d_ngrams = np.repeat(
                d_subwords * _ngram_scale(windows.n_grams), windows.n_grams, axis=0
            )
            self._move_vectors(
                feature_ids,
                np.vstack([d_words, *[d_ngrams] * len(NGRAM_LENGTHS)]),
                lr_scale,
            )

    def _move_vectors(
        self, feature_ids: np.ndarray, gradients: np.ndarray, lr_scale: float
    ) -> None:
        """Apply a norm-clipped gradient step, then weight decay, to the embeddings in this batch.

        A word only gains weight if it matters in many texts, which prevents overfitting to one text.
        """
        inverse, unique_ids = pd.factorize(feature_ids[feature_ids >= 0])
        step = (
            EMBEDDING_LEARNING_RATE
            * lr_scale
            * scatter_add(inverse, gradients[feature_ids >= 0], len(unique_ids))
        )
        step /= np.maximum(
            np.linalg.norm(step, axis=1, keepdims=True) / MAX_EMBEDDING_STEP, 1
        )
        updated = self.vectors[unique_ids] - step
        norms = np.linalg.norm(updated, axis=1, keepdims=True) + 1e-12
        self.vectors[unique_ids] = updated * np.maximum(
            1 - EMBEDDING_WEIGHT_DECAY * lr_scale / norms, 0
        )


def _initial_log_count_ratios(texts: pa.Array, labels: np.ndarray) -> pd.Series:
    """Select the vocabulary and return each feature's log-count ratio (Wang and Manning, 2012).

    The value is zero unless the feature is significantly more frequent in toxic texts. Initialising
    embeddings with these ratios lets max pooling select the right window from the first step.
    """

    def count_doc_frequencies(label: int) -> pd.Series:
        total = pd.Series([], pd.Index([], np.int64), np.float32)
        for chunk in iter_chunk_slices(texts, _BYTES_PER_COUNT):
            windows = _Windows(texts[chunk].filter(labels[chunk] == label))
            total = total.add(windows.texts_per_feature(), fill_value=0)
        return total

    clean, toxic = count_doc_frequencies(0).align(
        count_doc_frequencies(1), fill_value=0
    )
    doc_freq = clean + toxic
    features = doc_freq[doc_freq >= MIN_TEXTS_PER_FEATURE].nlargest(MAX_FEATURES).index
    in_vocab = doc_freq.index.isin(features)
    clean, toxic, toxic_prior = clean[in_vocab], toxic[in_vocab], labels.mean()
    log_ratio = np.log(
        np.maximum(toxic / toxic_prior * (1 - toxic_prior) / (clean + 1), 1)
    )
    deviance = sum(
        2 * observed * np.log(np.maximum(observed, 1) / (clean + toxic) / prior)
        for observed, prior in ((clean, 1 - toxic_prior), (toxic, toxic_prior))
    )
    return log_ratio * (deviance > MIN_DEVIANCE)


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and n-gram feature hashes, and each word's n-gram count per length."""
    data, bounds = ragged.flat_bytes(words)
    lengths = np.diff(bounds)
    # Wrap each word in spaces and zero-pad it so that no n-gram extends into the next word.
    offsets = ragged.lengths_to_offsets(lengths + 8)
    padded = np.zeros(offsets[-1] + 8, np.uint8)
    padded[offsets[:-1]] = padded[offsets[:-1] + lengths + 1] = ord(" ")
    padded[ragged.concat_ranges(offsets[:-1] + 1, lengths)] = data
    n_grams = np.maximum(lengths + 3 - min(NGRAM_LENGTHS), 1)
    byte_windows = np.ndarray(offsets[-1], "<i8", padded, strides=1)[
        ragged.concat_ranges(offsets[:-1], n_grams)
    ]
    # Hash each n-gram's bytes. A word's hash is the sum of the hashes of its 8-byte windows.
    ngram_hashes = [
        ragged.hash_pairs(byte_windows << 8 * (8 - length), length)
        for length in NGRAM_LENGTHS
    ]
    word_hashes = np.add.reduceat(
        ragged.hash_pairs(byte_windows, 0), ragged.lengths_to_offsets(n_grams)[:-1]
    )
    return np.concatenate([word_hashes, *ngram_hashes]).view(np.int64), n_grams


def _ngram_scale(n_grams: np.ndarray) -> np.ndarray:
    return n_grams[:, None].astype(np.float32) ** -0.5
