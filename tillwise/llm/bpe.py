"""Byte-level BPE encoding and decoding with predefined merge ranks.

Text is pre-tokenized into pieces with a regex. The distinct pieces in a batch are bucketed by length into padded
matrices. On each iteration, every row merges its leftmost lowest-rank pair and shifts the remaining tokens left.
"""

from __future__ import annotations

import heapq
import os
from base64 import b64decode
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, coalesce, col, sha2

from tillwise.llm.arrays import (
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    chunk_by_size,
    enable_heap_reuse,
)
from tillwise.llm.columns import null_to_empty
from tillwise.llm.documents import read_table

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Code points of letters and digits added after Unicode 16, the version used for pre-tokenization.
NEWER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_NEWER_LETTER = regex.sub(
    "[0-9A-F]+", lambda match: chr(int(match[0], 16)), f"[{']|['.join(NEWER_LETTERS)}]"
)

_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
# Sentinel used for matrix padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = np.iinfo(np.int32).max
_BYTES_PER_BATCH = 1 << 21
_IDS_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Open-addressing hash table mapping a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.bits = len(merges).bit_length() + 2
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NO_TOKEN, np.int32)
        for slot, (key, rank) in zip(
            self._slots(np.fromiter(merges, np.int64)).tolist(),
            merges.items(),
            strict=True,
        ):
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_TOKEN`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.ranks[slots].reshape(left.shape)


class Tokenizer:
    """Byte-level BPE tokenizer that encodes and decodes each row without truncation or a shuffle.

    ``ranks`` maps tokens to ids and must include all 256 single bytes. Special token strings are treated as
    ordinary text. Letters and digits follow Unicode 16, as in tiktoken. Null or empty text encodes to an empty
    array, and a null or empty array decodes to empty bytes. Duplicate rows and rows with a null ``doc_id`` are
    processed normally, extra columns are ignored, and an empty input produces an empty result.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.pairs = PairTable(ranks)
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load one Base64 token and rank per line. Defaults to the multilingual ranks in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            },
            pattern,
        )

    def encode(self, documents: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row, optionally adding ``decoded`` bytes in the same pass."""
        texts = documents.select("doc_id", null_to_empty("text").alias("text"))
        schema = f"doc_id {texts.dtypes[0][1]}, ids array<int>"
        if with_decoded:
            return texts.mapInArrow(
                lambda batches: self._decode(self._encode(batches)),
                f"{schema}, decoded binary",
            )
        return texts.mapInArrow(lambda batches: self._encode(batches), schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for each row. Unknown token ids raise an error."""
        token_ids = encoded.select(
            "doc_id", coalesce(col("ids").cast("array<int>"), array()).alias("ids")
        )
        schema = f"doc_id {token_ids.dtypes[0][1]}, ids array<int>, decoded binary"
        return token_ids.mapInArrow(lambda batches: self._decode(batches), schema)

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_heap_reuse()
        for batch in batches:
            for chunk in chunk_by_size(byte_lengths(batch["text"]), _BYTES_PER_BATCH):
                pieces = [
                    pa.array(doc_pieces, pa.string())
                    for doc_pieces in self._split(batch["text"][chunk])
                ]
                dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
                ids = self._encode_pieces(
                    dict_encoded.dictionary.cast(pa.binary())
                ).take(dict_encoded.indices)
                offsets = ids.offsets.take(
                    lengths_to_offsets([len(doc_pieces) for doc_pieces in pieces])
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "ids": _to_list_array(offsets, ids.values),
                    }
                )

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text. Letters and digits newer than Unicode 16 are masked with a symbol for matching."""
        for text, masked in zip(
            texts,
            pc.replace_substring_regex(texts, _NEWER_LETTER, "\ufffd"),
            strict=True,
        ):
            original = text.as_py()
            if text == masked:
                yield self.pattern.findall(original, concurrent=False)
            else:
                yield [
                    original[match.start() : match.end()]
                    for match in self.pattern.finditer(masked.as_py())
                ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary maps directly to its id, even if no merges produce it."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_TOKEN).to_numpy()
        # Store each piece's token ids starting at its byte offset.
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts[vocab_ids != _NO_TOKEN]] = vocab_ids[vocab_ids != _NO_TOKEN]
        buckets = np.where(
            vocab_ids == _NO_TOKEN, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            columns = np.arange(-1, width + 1)
            in_bounds = (columns >= 0) & (columns < lengths[rows, None])
            positions = (starts[rows, None] + columns)[in_bounds]
            matrix = np.full(in_bounds.shape, _NO_TOKEN, np.int32)
            matrix[in_bounds] = self.byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[in_bounds]
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)] = merged
        return _to_list_array(
            lengths_to_offsets(ids != _NO_TOKEN)[offsets], ids[ids != _NO_TOKEN]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a matrix padded on both sides. Each iteration drops finished rows and one column."""
        merged, rows = np.full_like(ids, _NO_TOKEN), np.arange(len(ids))
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), merge_pos]
            active = min_rank != _NO_TOKEN
            merged[rows[~active], : ids.shape[1]] = ids[~active]
            rows, ids, ranks, merge_pos, min_rank = (
                arr[active] for arr in (rows, ids, ranks, merge_pos, min_rank)
            )
            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, merge_pos] = min_rank
            ranks[row_idx, merge_pos - 1] = self.pairs.lookup(
                ids[row_idx, merge_pos - 1], min_rank
            )
            ranks[row_idx, merge_pos] = self.pairs.lookup(
                min_rank, ids[row_idx, merge_pos + 1]
            )
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece using a heap, in the same order as ``_merge_rows`` but without its quadratic cost."""
        size = len(piece)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := ends[ends[start]]) <= size
                and piece[start:end] in self.ranks
            ):
                heapq.heappush(
                    heap, (self.ranks[piece[start:end]], start, ends[start], end)
                )

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self.ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end
        ]

    def _decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).to_numpy()
            for chunk in chunk_by_size(lengths, _IDS_PER_BATCH):
                tokens = self.tokens.take(batch["ids"][chunk].flatten())
                if tokens.null_count:
                    raise ValueError("the vocabulary has no token for one of the ids")
                decoded = pc.binary_join(
                    _to_list_array(lengths_to_offsets(lengths[chunk]), tokens), b""
                )
                yield batch[chunk].append_column("decoded", decoded)


def _to_list_array(
    offsets: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_byte_bpe(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Round-trip each document and return its token count and SHA-256 digests of the ids and decoded bytes."""
    encoded = Tokenizer.load(ranks_path).encode(
        read_table(spark, data_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
