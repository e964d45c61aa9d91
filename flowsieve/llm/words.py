"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.llm import ragged

# Word character classes: anything but ASCII whitespace, or ASCII alphanumerics plus all non-ASCII.
NON_SPACE = r"[^\x20\x09-\x0D]"
NON_PUNCTUATION = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

_SPACE = pa.scalar(b" ", pa.large_binary())
_NOTHING = pa.scalar(b"", pa.large_binary())


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NON_SPACE}+")), F.lit(0)).cast(
        "bigint"
    )


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words.

    `lower` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, char_pattern: str = NON_SPACE, lower: bool = False
    ):
        self._data, self._text_bounds = ragged.flat_bytes(texts)
        content = self._data.tobytes().lower() if lower else self._data.tobytes()
        is_word_char = re.compile(char_pattern).match
        byte_table = bytes(bool(is_word_char(chr(byte))) for byte in range(256))
        in_word = np.frombuffer(content.translate(byte_table), bool)
        self._starts, self._stops = ragged.mask_to_spans(in_word, self._text_bounds)
        self.array = ragged.binary_array(
            np.frombuffer(content, np.uint8)[in_word],
            ragged.lengths_to_offsets(self._stops - self._starts),
        )
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.array)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = self.array.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every `length`-word window that fits within one text."""
        return ragged.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return each span's words joined by single spaces. Spans must be non-empty."""
        data, offsets = ragged.flat_bytes(
            pc.binary_join_element_wise(self.array, _NOTHING, _SPACE)
        )
        slices = map(slice, memoryview(offsets[starts]), memoryview(offsets[stops] - 1))
        return map(data.tobytes().__getitem__, slices)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(ragged.lengths_to_offsets(mask)[self.bounds])

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to per-text spans (`SPANS_TYPE`), zero-indexed within each text."""
        starts, stops = ragged.mask_to_spans(mask, self.bounds)
        offsets = self.bounds[self.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - offsets, stops - offsets], ["start", "stop"]
        )
        return ragged.list_array(spans, np.searchsorted(starts, self.bounds))

    def marked_by(self, spans: pa.ListArray) -> np.ndarray:
        """Convert spans back to a word mask. Spans may overlap; a null list selects no words."""
        offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        return ragged.spans_to_mask(starts, stops, len(self))

    def texts_without(self, mask: np.ndarray) -> pa.Array:
        """Return each text's bytes with the masked word spans removed and the rest unchanged."""
        starts, stops = ragged.mask_to_spans(mask, self.bounds)
        byte_ranges = np.column_stack([self._starts[starts], self._stops[stops - 1]])
        lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(self._data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        offset_shifts = ragged.lengths_to_offsets(lengths[1::2])[
            np.searchsorted(starts, self.bounds)
        ]
        return ragged.binary_array(
            self._data[keep_mask], self._text_bounds - offset_shifts
        )
