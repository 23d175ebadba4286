"""Tests for the BPE tokenizer: parity with tiktoken and encode/decode round trips."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.compare import to_sorted_rows
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tillwise.llm.bpe import SPLIT_PATTERN, Tokenizer, run_byte_bpe
from tillwise.llm.documents import read_table

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def encode_texts(tokenizer, texts):
    batches = tokenizer._encode(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    return [ids for batch in batches for ids in batch["ids"].to_pylist()]


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.lists(
        st.text() | st.text("aet hn\n'sé1!\x1c\x85 ", max_size=200),
        min_size=1,
        max_size=8,
    )
)
def test_encode_matches_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    assert encode_texts(tokenizer, texts) == [expected_ids(text) for text in texts]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # With these ranks, a byte merges with the preceding letter, digit or symbol only within the same pre-token.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = SINGLE_BYTE_RANKS | {pair: 256 + i for i, pair in enumerate(pairs)}
    encoding = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    probes = [
        "a{0}1{0}!{0}".format(chr(code))
        for code in range(0x110000)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    encoded = zip(texts, encode_texts(Tokenizer(ranks), texts), strict=True)
    assert [
        ord(text[1]) for text, ids in encoded if ids != encoding.encode_ordinary(text)
    ] == []


def test_encode_matches_tiktoken_across_pretoken_lengths(tokenizer, expected_ids):
    letters = generate_prose("letters", 1000).replace(" ", "")
    texts = [
        base[:length]
        for base in (letters, "a" * 600, " " * 600)
        for length in (*range(70), 511, 512, 513, 3000)
    ]
    assert encode_texts(tokenizer, texts) == [expected_ids(text) for text in texts]


def test_merges_leftmost_pair_on_ties_and_looks_up_whole_pretokens():
    tokenizer = Tokenizer(SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 257})
    assert encode_texts(tokenizer, ["aaa", "xyz", "xyzz"]) == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer({b"a": 0})


def test_round_trips_edge_case_rows(spark, tokenizer):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "<|endoftext|> 𠮷\0\r\n"),
        (4, "ab" * 100_000),
        (5, "x"),
        (5, "x"),
    ]
    decoded_df = tokenizer.decode(
        with_conflicting_columns(
            tokenizer.encode(with_conflicting_columns(table(spark, rows)))
        )
    )
    assert to_sorted_rows(decoded_df.select("doc_id", "decoded")) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_decode_returns_empty_for_null_ids_and_rejects_unknown_ids(spark):
    tokenizer = Tokenizer(SINGLE_BYTE_RANKS | {b"aa": 257})
    schema = "doc_id int, ids array<int>"
    assert to_sorted_rows(tokenizer.decode(table(spark, [(1, None)], schema))) == [
        (1, [], b"")
    ]
    with pytest.raises(PythonException, match="no token"):
        tokenizer.decode(table(spark, [(1, [256])], schema)).collect()


def test_handles_empty_input(spark, tokenizer):
    assert tokenizer.encode(table(spark, []), with_decoded=True).collect() == []


def test_matches_tiktoken_on_sample_corpus(spark, sample_dir, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row.doc_id, row.text, expected_ids(row.text))
        for row in read_table(spark, sample_dir).collect()
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert to_sorted_rows(run_byte_bpe(spark, sample_dir)) == sorted(expected)
