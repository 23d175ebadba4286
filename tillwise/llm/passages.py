"""Split texts into passages and encode each as a vector of stylometric features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import (
    changes,
    flatten_bytes,
    lengths_to_offsets,
    enable_heap_reuse,
)

PASSAGE_BYTES = 512

# ASCII character classes. Two additional classes cover the remaining ASCII characters and all non-ASCII bytes.
_CHAR_CLASSES = (
    " \t\r\v\f",
    "\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}=_",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES) + (byte > 127),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NORMALIZED_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8) * (
    _BYTE_TO_CLASS > 1
)
_WORD_LENGTHS, _WORD_BUCKETS = 12, 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PASSAGE_BITS = np.uint64(24)

NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _WORD_LENGTHS + _WORD_BUCKETS + 4


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, in input order, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``; an empty text yields one passage. The
    features are the relative frequencies of character-class transitions, word lengths and hashed words,
    three repetition metrics, and the passage size.
    """
    enable_heap_reuse()
    data, offsets = flatten_bytes(texts)
    text_lengths = np.diff(offsets)
    passage_counts = np.maximum(1, -(-text_lengths // PASSAGE_BYTES))
    text_ids = np.repeat(np.arange(len(passage_counts)), passage_counts)
    idx_in_text = (
        np.arange(len(text_ids)) - lengths_to_offsets(passage_counts)[text_ids]
    )
    passage_sizes = np.diff(
        offsets[text_ids]
        + idx_in_text * text_lengths[text_ids] // passage_counts[text_ids],
        append=len(data),
    )
    byte_passage_ids = np.repeat(np.arange(len(passage_sizes)), passage_sizes)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[offsets[:-1][text_lengths > 0]] = 0
        return shifted

    def count_per_passage(
        passage_ids: np.ndarray, bins: np.ndarray | int = 0, num_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + bins, minlength=len(passage_sizes) * num_bins
        ).reshape(-1, num_bins)

    char_classes = _BYTE_TO_CLASS[data]
    normalised = _NORMALIZED_BYTES[data]
    transition_counts = count_per_passage(
        byte_passage_ids,
        lag(char_classes) * _NUM_CHAR_CLASSES + char_classes,
        _NUM_CHAR_CLASSES**2,
    )

    in_word = char_classes > 1
    word_starts = np.flatnonzero(in_word & ~lag(in_word))
    word_passage_ids = byte_passage_ids[word_starts]
    word_hashes = _mix_hash(
        np.add.reduceat(
            _mix_hash(lag(normalised).astype(np.uint64) << 8 | normalised) * in_word,
            word_starts,
        )
    )
    word_text_ids = text_ids[word_passage_ids].astype(np.uint64)
    text_word_hashes = _mix_hash(word_hashes + word_text_ids)
    in_same_text = word_text_ids[2:] == word_text_ids[:-2]
    trigram_hashes = _mix_hash(
        _mix_hash(_mix_hash(text_word_hashes[:-2]) + word_hashes[1:-1])
        + word_hashes[2:]
    )
    word_lengths = np.add.reduceat(in_word, word_starts, dtype=np.int32)
    word_features = [
        count_per_passage(
            word_passage_ids, np.minimum(word_lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        count_per_passage(
            word_passage_ids,
            (word_hashes % _WORD_BUCKETS).astype(np.int64),
            _WORD_BUCKETS,
        ),
        count_per_passage(word_passage_ids[~changes(text_word_hashes)]),
        count_per_passage(
            _locate_repeated_hashes(
                _mix_hash(word_hashes + word_passage_ids.astype(np.uint64)),
                word_passage_ids,
            )
        ),
        count_per_passage(
            _locate_repeated_hashes(
                trigram_hashes[in_same_text], word_passage_ids[2:][in_same_text]
            )
        ),
    ]
    num_bytes = passage_sizes[:, None]
    features = [
        transition_counts / np.maximum(num_bytes, 1),
        np.hstack(word_features) / np.maximum(count_per_passage(word_passage_ids), 1),
        num_bytes / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), passage_counts


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)


def _locate_repeated_hashes(hashes: np.ndarray, passage_ids: np.ndarray) -> np.ndarray:
    """Return the passage id of every occurrence of a hash after its first."""
    sorted_keys = np.sort(hashes << _PASSAGE_BITS | passage_ids.astype(np.uint64))
    return (
        sorted_keys[~changes(sorted_keys >> _PASSAGE_BITS)] % (1 << _PASSAGE_BITS)
    ).astype(np.int64)
