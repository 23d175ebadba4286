"""Batch word tokenization by script, character n-gram language scoring, and Viterbi decoding."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import changes, lengths_to_offsets

# Unicode ranges of the letters and marks of each script. All other letters map to OTHER_SCRIPT.
SCRIPTS = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Script ids start at 1; 0 is reserved for non-word characters.
OTHER_SCRIPT = len(SCRIPTS) + 1
GRAM_BITS = 16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_ITEMS = 512


def _get_script_id(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return 0
    matches = (
        any(low <= ord(character) <= high for low, high in ranges)
        for ranges in SCRIPTS.values()
    )
    return next(
        (script_id for script_id, is_match in enumerate(matches, 1) if is_match),
        OTHER_SCRIPT,
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. A word is a maximal run of letters and marks in one script.

    Each word has a ``text`` index, a ``start`` offset and ``length`` in code points, and a ``script`` id.
    ``grams`` holds the hashed 1-, 3- and 5-grams centred on each word character.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    grams: list[np.ndarray]

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        """Tokenize texts into words, ignoring case."""
        code_points = np.frombuffer(
            "  ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        alphabet = np.flatnonzero(np.bincount(code_points))
        script_table = np.zeros(alphabet[-1] + 1, np.uint8)
        lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
        script_table[alphabet] = [_get_script_id(chr(code)) for code in alphabet]
        lowercase_table[alphabet] = [
            ord(chr(code).lower()[0]) if script_table[code] else 0 for code in alphabet
        ]
        scripts = script_table[code_points]
        lowered = lowercase_table[code_points]

        boundaries = np.flatnonzero(changes(scripts))
        is_word = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        text_offsets = lengths_to_offsets([len(text) + 2 for text in texts]) + 2
        text_indices = np.searchsorted(text_offsets, starts, side="right") - 1

        current = lowered[2:-2]
        left = lowered[1:-3]
        right = lowered[3:-1]
        gram1 = current * _HASH_MULTIPLIER
        gram3 = ((gram1 + left) * _HASH_MULTIPLIER + right) * _HASH_MULTIPLIER
        gram5 = (
            (gram3 + lowered[:-4] * (left > 0)) * _HASH_MULTIPLIER
            + lowered[4:] * (right > 0)
        ) * _HASH_MULTIPLIER
        char_indices = np.flatnonzero(current)
        grams = [
            (hashes[char_indices] >> (32 - GRAM_BITS)).astype(np.intp)
            for hashes in (gram1, gram3, gram5)
        ]
        return cls(
            text_indices,
            starts - text_offsets[text_indices],
            lengths,
            scripts[starts],
            grams,
        )

    def scores(self, log_probs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood per language, or ``-inf`` where its script rules out the language."""
        scores = np.full((len(self.text), len(log_probs)), -np.inf, np.float32)
        word_offsets = lengths_to_offsets(self.length)[:-1]
        allowed = candidates[self.script]
        for language in np.flatnonzero(allowed.any(axis=0)):
            char_scores = sum(
                log_probs[language].take(grams) for grams in self.grams
            ) / len(self.grams)
            np.copyto(
                scores[:, language],
                np.add.reduceat(char_scores, word_offsets),
                where=allowed[:, language],
            )
        return scores


def viterbi(
    scores: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    block_size: int = _BLOCK_ITEMS,
) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus ``penalty`` per label transition.

    ``scores`` has one row per item of the concatenated sequences, whose sizes are in ``lengths``. ``penalty`` must
    be non-negative. Ties prefer the current label, then the first label. ``block_size`` does not affect the result.
    """
    return _trace_back(
        _compute_score_deficits(scores, lengths, penalty, block_size), lengths, penalty
    )


def _compute_score_deficits(
    scores: np.ndarray, lengths: np.ndarray, penalty: float, block_size: int
) -> np.ndarray:
    """For each item and label, compute the score gap between the best path ending there and the item's best path.

    Sequences are split into blocks processed in lockstep, one item per step. A block is recomputed when its initial
    state differs from the previous block's final state. Initial states fade quickly, so two passes usually converge.
    """
    positions = np.arange(len(scores)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    block_starts = np.flatnonzero(positions % block_size == 0)
    sizes = np.diff(block_starts, append=len(scores))
    is_continuation = positions[block_starts, None] > 0
    deficits = np.empty_like(scores)
    initial = np.zeros_like(scores[block_starts])
    pending = np.arange(len(block_starts))
    while len(pending):
        pending = pending[np.argsort(-sizes[pending])]
        starts = block_starts[pending]
        prev_deficits = initial[pending]
        for step, n_active in enumerate(
            np.searchsorted(-sizes[pending], -np.arange(sizes[pending[0]])).tolist()
        ):
            indices = starts[:n_active] + step
            totals = scores.take(indices, axis=0) - np.minimum(
                prev_deficits[:n_active], penalty
            )
            deficits[indices] = prev_deficits = (
                totals.max(axis=1, keepdims=True) - totals
            )
        new_initial = np.where(
            is_continuation, np.minimum(deficits[block_starts - 1], penalty), 0
        )
        pending = np.flatnonzero((np.abs(new_initial - initial) > 0).any(axis=1))
        initial = new_initial
    return deficits


def _trace_back(
    deficits: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Backtrack the best paths one span at a time, keeping each label until its deficit exceeds ``penalty``."""
    indices = np.arange(len(deficits), dtype=np.int32)[:, None]
    backpointers = np.maximum.accumulate(np.where(deficits > penalty, indices, -1))
    offsets = lengths_to_offsets(lengths)
    span_labels = np.full(len(deficits), -1)
    starts, cursors = offsets[:-1], offsets[1:] - 1
    while (is_active := cursors >= starts).any():
        starts = starts[is_active]
        cursors = cursors[is_active]
        span_labels[cursors] = deficits[cursors].argmin(axis=1)
        cursors = backpointers[cursors, span_labels[cursors]]
    span_ends = np.flatnonzero(span_labels >= 0)
    return np.repeat(span_labels[span_ends], np.diff(span_ends, prepend=-1))
