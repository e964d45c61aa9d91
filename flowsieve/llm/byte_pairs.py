"""Vectorized byte-level byte-pair encoding (BPE), limited to token counting."""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from flowsieve.errors import InputError
from flowsieve.llm import ragged

# Contraction suffixes that the byte-level pre-tokenizer keeps with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max


def load_encoding(tokenizer_json: str) -> "BytePairEncoding":
    """Load a `tokenizers` JSON string, rejecting unsupported settings that affect token counts."""
    settings = json.loads(tokenizer_json)
    _check_supported(settings)
    return BytePairEncoding(settings)


class BytePairEncoding:
    """BPE token counter built from a vocabulary's ranked merges and added tokens."""

    def __init__(self, settings: dict):
        ids = settings["model"]["vocab"]
        merges = settings["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._byte_ids = np.array([ids[symbol] for symbol in _byte_symbols()], np.int64)
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in pairs], np.int64
        )
        added_tokens = (token["content"] for token in settings["added_tokens"])
        self._added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )

    def count_tokens(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text, which must be valid UTF-8. Added tokens count as one."""
        texts = texts.fill_null(b"")
        if not self._added_pattern:
            return self._count_plain(texts)
        parts = pc.split_pattern_regex(texts, self._added_pattern)
        n_parts = parts.value_lengths().to_numpy()
        return (
            ragged.segment_sums(self._count_plain(parts.flatten()), n_parts).astype(int)
            + n_parts
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, n_pre_tokens = pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        n_symbols = self._surviving_symbols(encoded.dictionary)
        return ragged.segment_sums(
            n_symbols[encoded.indices.to_numpy()], n_pre_tokens
        ).astype(int)

    def _surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count symbols after BPE. Each iteration merges every pre-token's lowest-rank pairs."""
        data, offsets = ragged.flat_bytes(pre_tokens)
        n_symbols = np.diff(offsets)
        active = np.arange(len(pre_tokens))
        symbols = self._byte_ids[data]
        # Cache the rank of the pair starting at each symbol, and recompute only stale entries.
        ranks = np.empty(len(symbols), np.int32)
        stale = np.ones(len(symbols), bool)
        while len(active):
            lengths = n_symbols[active]
            offsets = ragged.lengths_to_offsets(lengths)
            stale_idx = np.flatnonzero(stale[:-1])
            new_ranks = self._pairs.get_indexer(
                symbols[stale_idx] << 32 | symbols[stale_idx + 1]
            )
            ranks[stale_idx] = np.where(new_ranks < 0, _NO_MERGE, new_ranks)
            ranks[offsets[1:] - 1] = _NO_MERGE

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks < _NO_MERGE, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(lengths)))
            )
            symbols[merge_idx] = self._merged_ids[ranks[merge_idx]]
            stale[:] = False
            stale[merge_idx] = stale[merge_idx - 1] = True
            keep_mask[merge_idx + 1] = False

            n_remaining = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
            active = active[n_remaining > 0]
            n_symbols[active] = n_remaining[n_remaining > 0]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            stale = stale[keep_idx]
        return n_symbols


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts by the byte-level pattern, returning the pre-tokens and their count per text.

    A pre-token is a contraction, a run of letters, numbers or other symbols with an optional
    leading space, or a run of whitespace (excluding its last character if more text follows).
    """
    data, byte_offsets = ragged.flat_bytes(texts)
    char_to_byte = np.flatnonzero(data & 0xC0 != 0x80)
    char_offsets = np.searchsorted(char_to_byte, byte_offsets)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[char_offsets] = True

    is_token_start = is_text_start.copy()
    is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_token_start[last_spaces] = True
    is_token_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True

    starts = np.flatnonzero(is_token_start[:-1])
    pre_tokens = ragged.binary_array(data, np.append(char_to_byte[starts], len(data)))
    return pre_tokens, np.diff(np.searchsorted(starts, char_offsets))


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as a letter, number, whitespace or other.

    Thousands of code points differ between Unicode versions, so probe the library's own
    pre-tokenizer to see which sample character each one is grouped with.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    lookup = np.full(code_points.max(initial=0) + 1, _OTHER, np.uint8)
    for cp in [
        *range(min(128, len(lookup))),
        *pd.unique(code_points[code_points >= 128]).tolist(),
    ]:
        for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_SPACE, "\t")):
            if len(split(sample + chr(cp))) == 1:
                lookup[cp] = char_class
                break
    return lookup[code_points]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. "aaaa"), starting from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]


def _byte_symbols() -> list[str]:
    """Map all 256 bytes to vocabulary symbols: visible bytes unchanged, others from U+0100 up."""
    invisible = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or settings["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in settings["added_tokens"]
            for option in token_options
        )
    ):
        raise InputError("Only plain byte-level BPE without a normalizer is supported")
